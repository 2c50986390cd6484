"""Readers that parse raw JSON and CSV files into typed rows and separate out malformed records."""
