"""Data sources: Parquet snapshots, the operational database, merchant list files and CSV files."""
