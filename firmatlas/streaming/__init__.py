"""Streaming jobs that incrementally update a table from new files in a directory.

Each run processes the available data and stops; rerun it with the same output directory to resume.
Rows may be duplicated or arrive weeks late, so no watermark can be set. State is therefore kept
in partitioned tables instead of an unbounded state store, and every write is idempotent so that
micro-batches can be replayed.
"""
