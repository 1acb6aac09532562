"""Structured Streaming jobs: continuous ingestion, the event sink and live panels."""
