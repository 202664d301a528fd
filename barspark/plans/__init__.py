"""Batch jobs that load and maintain a warehouse, and the read queries it serves.

Every job is safe to rerun after an interruption: each table is updated in a single atomic commit,
and every step is idempotent.
"""
