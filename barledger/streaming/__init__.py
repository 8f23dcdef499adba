"""Streaming jobs that incrementally update tables from a landing directory.

Rows may arrive days late and must still be processed, so no job sets a watermark. Small running
aggregates are kept in Spark's state store. State that grows with the input is kept in a table
instead and updated idempotently, so replaying a batch has no effect. Tables that are upserted by
key are stored as changelogs: read them with `sinks.changelog.read_current_rows`.
"""
