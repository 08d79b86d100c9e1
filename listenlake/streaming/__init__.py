"""Structured Streaming jobs that keep stored tables up to date.

Late data is always processed, so no watermark drops rows. Processed records are therefore tracked
in stored tables, from which each micro-batch reads only its own time range; Spark's state store
holds only timers. Spark replays a batch after an interruption, and every job is idempotent.
"""
