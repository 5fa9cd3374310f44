"""Structured Streaming jobs: telemetry read as a stream of files."""
