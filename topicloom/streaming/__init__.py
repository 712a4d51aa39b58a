"""Streaming queries that update tables incrementally.

Each query keeps a checkpoint alongside its tables and writes each micro-batch under its batch id, so
a restart neither loses nor duplicates rows. Late data is always accepted, so no watermarks are used.
"""
