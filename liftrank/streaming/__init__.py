"""Structured Streaming jobs: bests upkeep, archive ingest and probe answering.

Each job reads a folder as a file stream, handles every micro-batch with
``foreachBatch`` and records progress in a checkpoint folder, so a stopped job
resumes where it left off.  Every batch handler is idempotent (a replayed batch
changes nothing), which together with the checkpoint gives exactly-once results.
"""
