"""Structured Streaming utilities: query startup, monitoring and idempotent sinks."""
