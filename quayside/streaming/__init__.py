"""Structured Streaming versions of the feed jobs.

Every query keeps its progress in a checkpoint folder, so a stopped query restarts where it left off:
file sources remember which files they read, the file sink commits each micro-batch once, and
``foreachBatch`` writers make each batch's output idempotent by keying it with the batch id.
"""
