"""Batch jobs. Jobs that write tables are idempotent and safe to rerun after an interruption."""
