"""Structured Streaming: the ingest runner shared by all jobs and the
stream-specific operators (message dedupe with a one-hour memory, event-time
window rollups, incremental file landing and run-summary upserts)."""

__all__ = []
