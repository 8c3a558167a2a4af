"""Structured Streaming jobs: topic messages to silver, and live rating counts."""
