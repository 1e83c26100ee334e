"""Batch jobs that write data. Each can be rerun after a failure without losing or duplicating rows."""
