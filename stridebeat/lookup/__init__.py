"""Lookup tables built from the daily CSV logs, each keyed for one access pattern."""
