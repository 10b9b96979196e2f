"""Structured Streaming jobs: candle upserts, momentum allocations and model scoring as rows land.

All three read a file source, keep progress in a checkpoint folder and are safe to stop and
restart: the sinks are either Spark's exactly-once file sink or per-batch folders written with
overwrite, so a replayed micro-batch rewrites the same output instead of adding to it.
"""
