"""Structured Streaming jobs: ingest, upsert, game index, pending files and live team form."""
