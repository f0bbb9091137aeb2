"""Entry point for ``python -m bunchwatch`` and ``spark-submit``."""

from bunchwatch.cli import main

if __name__ == "__main__":
    main()
