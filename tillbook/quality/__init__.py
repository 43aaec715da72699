"""Input data quality checks, and audits of records double-counted or excluded by consolidation."""
