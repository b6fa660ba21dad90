"""Continuous ingest: weekly weather and weather payloads as Structured Streaming jobs."""
