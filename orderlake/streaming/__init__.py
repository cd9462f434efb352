"""Structured Streaming jobs: ingest, monitors, recovery and replay."""
