"""Structured Streaming jobs.

Each job stores its tables and checkpoints under a single state directory. Restarting with the same
directory resumes from the last checkpoint, and replaying a micro-batch is idempotent.
"""
