"""Spark jobs that turn raw listening logs and balance-trainer readings into analytics tables."""

__version__ = "0.1.0"
