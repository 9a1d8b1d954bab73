"""Structured Streaming jobs: ingest, archive, windowed counts, documents, dedup, change feeds.

Every job takes its own checkpoint folder (progress and state), starts a query
and returns it. The default trigger is one micro-batch per minute; a finite run
passes ``{"availableNow": True}``, which processes everything available, runs
the closing batch that flushes watermarked state, and stops.
"""
