"""Structured Streaming operators over the weather message topic."""
