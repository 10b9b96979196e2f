"""Operators over many series at once: windows, splits, statistics, sizing and metrics."""
