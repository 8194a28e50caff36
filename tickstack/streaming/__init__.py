"""Structured Streaming jobs.  Every query keeps a checkpoint, so a restart resumes after the
last committed micro-batch; ``trigger=None`` runs until caught up (backfill and tests)."""
