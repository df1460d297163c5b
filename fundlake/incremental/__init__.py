"""Incrementally updated tables and history tables."""
