"""Incremental jobs: Structured Streaming queries over arriving line files, and batch merges.

Every streaming job keeps its progress in a checkpoint folder on shared storage, so a stop and
restart neither loses nor repeats input. Results that change over time are written as an update
log: each micro-batch writes its changed rows under ``batch_id=<n>``, overwriting that folder if
the batch is replayed after a failure, and readers take the latest row per key.
"""
