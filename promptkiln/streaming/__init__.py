"""Structured Streaming jobs: response log upserts, rates, alerts, volumes, chat ingest."""
