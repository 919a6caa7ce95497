"""Structured Streaming jobs that keep stored tables up to date.

Arbitrarily late data is accepted, so no job sets a watermark. All jobs resume from their checkpoint
on restart, and batch writes are idempotent.
"""
