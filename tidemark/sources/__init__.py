"""Readers that turn landed tables into typed, deduplicated rows, and sinks that write results."""
