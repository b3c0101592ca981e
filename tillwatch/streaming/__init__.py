"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark: rows can arrive many days late or have future or null timestamps, and must
still be counted. As a result, the output never depends on micro-batch boundaries.
"""
