"""Structured Streaming jobs: validation, deduplication, current records,
on-time completeness and parsing of landed lines, read as file streams."""
