"""Batch jobs. Each reads an input directory, writes to a warehouse, and is safe to rerun."""
