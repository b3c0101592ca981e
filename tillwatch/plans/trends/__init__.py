"""Sales trends over time and anomaly detection."""
