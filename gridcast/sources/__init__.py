"""Explicit schemas, batch and streaming readers, and partitioned output tables."""
