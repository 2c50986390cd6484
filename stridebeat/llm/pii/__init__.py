"""PII detection and redaction using only Spark SQL expressions."""
