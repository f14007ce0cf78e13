"""Structured Streaming: trip files as they arrive, sliding-window rankings, live reports."""
