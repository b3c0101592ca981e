"""Statistical models that are fitted and applied on Spark."""
