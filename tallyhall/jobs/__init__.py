"""Batch jobs that write multiple tables and can be safely rerun after an interruption."""
