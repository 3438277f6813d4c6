"""Structured Streaming jobs: continuous feed ingest and rollup maintenance."""
