"""Streaming queries that incrementally update warehouse tables.

A lap can arrive days late and still affect its whole session, so no stream uses a watermark or drops late
data. State is kept in partitioned tables rather than in the state store: each micro-batch is merged into those
tables, and the affected keys (sessions, weekends, championships) are recomputed from their own partitions
using the same plans as the batch jobs.
Micro-batch processing is idempotent, so a stopped stream resumes from its checkpoint without losing or
duplicating rows.
"""
