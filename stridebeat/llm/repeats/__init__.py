"""Exact substring deduplication using suffix arrays and longest-previous-factor arrays."""
