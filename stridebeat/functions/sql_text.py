"""Helpers for quoting identifiers and literals in SQL statements."""

from collections.abc import Mapping

from pyspark.sql.types import StructType


def identifier(*parts: str) -> str:
    """Return a quoted identifier such as `database`.`table`, safe for hyphens and keywords."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: str) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_options(options: Mapping[str, str]) -> str:
    """Format reader and writer options for an OPTIONS clause."""
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in options.items()
    )


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as DDL column definitions for a CREATE or ALTER statement."""
    return ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}" for field in schema
    )
