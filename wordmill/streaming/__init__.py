"""Structured Streaming jobs over relayed log lines and file deliveries."""
