"""Structured Streaming jobs over the key/value message stream."""
