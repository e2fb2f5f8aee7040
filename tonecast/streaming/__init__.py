"""Structured Streaming consumers of the broker's post messages."""
