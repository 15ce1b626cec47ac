"""Batch jobs that write to an output folder. Each is safe to rerun after an interruption."""
