"""Daily sales consolidation and reporting for online retail, on Apache Spark."""

__version__ = "0.1.0"
