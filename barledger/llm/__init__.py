"""Prepare training data for language models: extract, filter, deduplicate, scan, mix, encode.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They read only the specified columns, so other input columns cannot cause name collisions.
  Operators that filter or mix documents pass all columns through unchanged.
- Null text is treated as an empty string, and text is always read in full.
- Empty input returns an empty result with the usual schema.
- Intermediate tables are written to `spark.checkpoint.dir`, so losing an executor reruns only that
  executor's tasks.
"""
