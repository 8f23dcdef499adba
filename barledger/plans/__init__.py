"""End-to-end jobs that modify stored tables. Each can be rerun after an interruption."""
