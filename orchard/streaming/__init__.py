"""Structured Streaming jobs for the message feed: ingest, dedupe, extract, score and load."""
