"""Structured Streaming jobs: file-source streams processed with foreachBatch.

Each micro-batch commits to a CollectionStore (or an output table) and records
its batch id, so a batch replayed after a restart is recognised and not applied
twice; Spark's checkpoint records which files each batch read, so nothing is
skipped either.
"""
