"""Batch jobs that persist their results and can safely be rerun after an interruption."""
