"""Structured Streaming variants of the batch jobs, restartable from a checkpoint."""
