"""Structured Streaming versions of the traffic and capture jobs."""
