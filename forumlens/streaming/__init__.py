"""Structured Streaming jobs: continuous ingest, dead-thread tracking and incremental scoring."""
