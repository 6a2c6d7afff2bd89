"""Structured Streaming jobs: windowed statistics, ingestion and taps."""
