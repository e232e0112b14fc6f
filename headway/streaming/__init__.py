"""Structured Streaming jobs over landed realtime snapshots and lookup messages."""
