"""Exact statistics of integer arrays."""
