"""Structured Streaming forms of the jobs: ingest, detection, matching and monitoring."""
