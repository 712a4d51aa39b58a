"""Whole jobs. Each takes a session and a source, reads what it needs and returns its result.

Jobs that store something take an ``output`` folder. Without one they write to a new folder in the
cluster's shared scratch space. The ``*_sql`` modules state the jobs' results as DuckDB queries.
"""
