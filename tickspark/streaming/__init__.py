"""Structured Streaming jobs: page ingest, live market snapshot, enriched board rows."""
