"""Storage layer: plain Parquet and CSV directories on any file system that Spark can access."""
