"""Operators that turn raw text into training data for language models.

Nothing else in bunchwatch imports this package, so it can be left out of an installation.
"""
