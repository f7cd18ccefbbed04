"""Structured Streaming jobs, live views and the idempotent result tables they write."""
