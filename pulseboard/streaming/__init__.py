"""Streaming jobs (topic -> fact tables and live rollups) and exactly-once sinks."""
