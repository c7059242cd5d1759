"""Structured Streaming jobs: live monthly berthing figures and archive ingestion."""
