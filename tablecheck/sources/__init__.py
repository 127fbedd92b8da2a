"""Readers and writers: tables in any Spark format, CSV reports, landed CSV
lines and run-request payloads."""
