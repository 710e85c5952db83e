"""Structured Streaming jobs: landed files ingested, archived and reported as they arrive."""
