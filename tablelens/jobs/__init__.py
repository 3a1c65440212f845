"""Batch jobs that persist their results and are safe to restart after an interruption."""
