"""Batch jobs that connect operators to their source and target tables."""
