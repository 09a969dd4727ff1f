"""Structured Streaming jobs over deliveries arriving in load order."""
