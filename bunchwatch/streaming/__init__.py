"""Structured Streaming jobs that behave the same on live Kafka feeds and recorded feeds."""
