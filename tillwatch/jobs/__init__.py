"""Batch jobs that write files and tables. Every job is safe to interrupt and rerun."""
