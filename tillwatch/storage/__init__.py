"""Output storage: files, scratch space and atomically updated Parquet tables."""
