"""Structured Streaming jobs that consume the two feeds and resume from checkpoints.

Small state is kept in Spark's state store. However, several results must include arbitrarily late
data for every aircraft or city, so no watermark could evict their state. Those jobs keep their
state in a date-partitioned table, and each micro-batch reads and writes only the affected dates.
"""
