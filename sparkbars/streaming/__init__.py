"""Structured Streaming jobs: polled bars, live signals, positions and page ingest."""
