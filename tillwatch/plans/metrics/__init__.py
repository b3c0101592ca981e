"""Order, return and review metrics over four time windows."""
