"""Models fitted over all series with MLlib."""
