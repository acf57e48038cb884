"""Structured Streaming jobs: exactly-once ingestion of landed files and
arrival monitoring.  Each runs with ``trigger(availableNow=True)`` and a
checkpoint, so a scheduled run processes what arrived since the last one and a
restart after a crash neither loses nor repeats work."""
