"""Readers and writers for source tables, databases, CSV snapshots and stored tables."""
