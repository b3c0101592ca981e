"""Return request handling: decisions, latency and backlog."""
