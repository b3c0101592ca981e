"""Column expressions shared by the plans: timestamps, windows, measures and report formatting."""
