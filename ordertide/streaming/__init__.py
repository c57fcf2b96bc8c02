"""Structured Streaming: loading order files as they land."""
