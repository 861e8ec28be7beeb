"""Streaming jobs that update results incrementally as rows and files arrive.

Late data must be counted even if it is months old, so no stream uses a watermark. Every job can
be stopped at any point and restarted without losing or duplicating rows.

Per-parcel state lives in Spark's state store, so the cost of a micro-batch scales with its size
rather than with the full history. The table named after each job holds one row per key.
"""
