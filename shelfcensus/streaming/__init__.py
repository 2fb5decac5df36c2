"""Structured Streaming jobs that update stored results as files arrive in a landing folder.

Each job stores its checkpoint and tables under one output folder. Writes are idempotent by batch ID,
so replaying a micro-batch after a restart neither loses nor duplicates rows.
"""
