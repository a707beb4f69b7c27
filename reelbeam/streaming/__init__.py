"""Restartable Structured Streaming jobs.

Every job reads a file stream with a fixed schema, keeps its progress in a checkpoint
and publishes its table through an idempotent sink: either Spark's exactly-once file
sink, or ``foreachBatch`` snapshots written under their batch id (a replayed batch
rewrites the same snapshot from the same predecessor).
"""
