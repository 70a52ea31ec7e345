"""Structured Streaming jobs: incremental GraphML ingestion and live route and
elevation results."""
