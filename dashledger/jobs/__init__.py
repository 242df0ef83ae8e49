"""Batch jobs. Each writes its result as a new table version and is safe to interrupt and rerun."""
