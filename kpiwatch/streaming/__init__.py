"""Structured Streaming jobs and the latest-wins upsert they write through."""
