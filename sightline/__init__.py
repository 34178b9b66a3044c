"""Destination analytics on Spark: places, visitor flow, visitors and plans."""

__version__ = "0.1.0"
