"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays."""
