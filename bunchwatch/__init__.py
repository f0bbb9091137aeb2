"""Bus-bunching analytics over vehicle-position feeds, written as Spark jobs."""

__version__ = "0.1.0"
