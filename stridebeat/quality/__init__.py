"""Data quality checks, quality gates, and monitors for incoming feeds."""
