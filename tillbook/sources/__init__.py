"""Readers: Parquet tables, JSON order files, CSV exports and SQL dump text."""
