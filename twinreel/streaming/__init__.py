"""Structured Streaming views of the message topic."""
