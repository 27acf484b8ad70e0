"""Structured Streaming jobs: file ingest, streaming cleaning and live metrics."""
