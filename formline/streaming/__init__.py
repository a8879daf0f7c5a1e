"""Structured Streaming jobs that keep stored tables up to date.

Arbitrarily late data must be accepted, so a watermark could never evict state. Most jobs therefore
keep their history in season-partitioned tables, append only each micro-batch's changes, and write
idempotently so that a batch can be replayed after a restart.
"""
