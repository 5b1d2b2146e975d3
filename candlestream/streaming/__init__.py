"""Structured Streaming jobs: ingest writers and incrementally maintained candle and dashboard state."""
