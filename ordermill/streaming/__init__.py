"""Structured Streaming jobs: continuous feed ingest, live daily revenue, continuous upload import."""
