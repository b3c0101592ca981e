"""Merchant analyses: peer comparisons and cross-merchant relationships."""
