"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress and state in a checkpoint folder, so a
stopped query resumes after its last committed micro-batch.  Sinks are
``foreachBatch`` writers that are idempotent per batch id: a batch replayed
after a restart rewrites the same output instead of adding to it.
"""
