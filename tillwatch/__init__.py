"""Merchant health metrics, reports and monitoring on Apache Spark."""
