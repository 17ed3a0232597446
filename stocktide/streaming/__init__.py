"""Structured Streaming consumers that update tables from message topics."""
