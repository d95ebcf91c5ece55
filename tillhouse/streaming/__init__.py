"""Structured Streaming jobs that process transaction line files as they arrive."""
