"""Structured Streaming jobs: staging upserts and question retrieval."""
