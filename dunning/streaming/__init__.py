"""Structured Streaming jobs: continuous ingestion, feature maintenance,
monthly recovery counts and outreach scores."""
