"""Structured Streaming jobs: tick capture, bar stream, live tables, feed publishing."""
