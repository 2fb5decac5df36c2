"""Batch jobs that write their outputs to storage. All are safe to interrupt and rerun."""
