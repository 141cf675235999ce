"""Structured Streaming jobs that keep tables up to date as downloads and edits arrive.

No job uses a watermark, because late data must never be dropped and duplicates must be detected
however late they arrive. Writes are keyed by micro-batch number and are idempotent, so restarting
a job neither loses nor duplicates data.
"""
