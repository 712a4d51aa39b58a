"""Readers and writers for source tables, text files, models, edge lists and incrementally updated tables."""
