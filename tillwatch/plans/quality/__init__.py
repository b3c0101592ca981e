"""Data quality checks for source table issues that affect the report."""
