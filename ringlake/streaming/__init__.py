"""Structured Streaming jobs: log ingest, fan-out, drains and live aggregates."""
