"""Strict reader for CSV files with one record per line and a header in each file.

Spark's CSV reader silently repairs malformed quoting and does not expose line numbers, which
are needed to deduplicate records with the same key. Files are therefore scanned as text, and
each line is validated and split with regular expressions for RFC 4180 fields.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    regexp_extract_all,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stridebeat import schemas
from stridebeat.functions.text import null_if_empty, parse_as, parse_whole_number
from stridebeat.sources.files import FileSet, Records, scan_lines, materialize_line_scan

# A field is either quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
# Matches a field and its trailing comma in a well-formed line, capturing the unquoted content.
_FIELD_CONTENT_PATTERN = r'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^,]*+)"?+,'
_BLANK_LINE_PATTERN = r"(?U)^\s*+\z"


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    scientific: Collection[str] = (),
    keep_empty: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse and validate `line`, replacing it with the same result columns as `parse_json_lines`.

    A line must have exactly one field per column of `schema`. The record contains `columns`
    (all by default), each of which must be empty or valid for its type. Bigint columns listed in
    `scientific` also accept whole numbers such as `1.73080E+12`, as exported by spreadsheets.
    Empty fields become null, unless `keep_empty` preserves them as empty strings in text columns.
    """
    line = col("line")
    is_well_formed = line.rlike("^" + ",".join([_FIELD_PATTERN] * len(schema)) + r"\z")
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN))
    fields_df = lines.withColumn(
        "_fields", _pushdown_barrier(when(is_well_formed, fields))
    )

    values, type_mismatches = [], []
    for name in columns or schema.names:
        position = schema.names.index(name)
        data_type = schema[name].dataType
        text = get("_fields", position)
        if data_type == schemas.TEXT:
            value = replace(
                text if keep_empty else null_if_empty(text), lit('""'), lit('"')
            )
        else:
            number = (
                parse_whole_number(text)
                if name in scientific
                else parse_as(text, data_type)
            )
            fields_df = fields_df.withColumn(
                f"_number{position}", _pushdown_barrier(number)
            )
            value = col(f"_number{position}")
            type_mismatches.append(when((text != "") & value.isNull(), name))
        values.append(value.alias(name))

    first_mismatch = coalesce(*type_mismatches, lit(None).cast("string"))
    is_accepted = col("_fields").isNotNull() & col("column_name").isNull()
    reason = when(col("column_name").isNotNull(), "type").when(
        col("_fields").isNull() & ~line.rlike(_BLANK_LINE_PATTERN), "syntax"
    )
    return fields_df.withColumn(
        "column_name", _pushdown_barrier(first_mismatch)
    ).select(
        *[name for name in lines.columns if name != "line"],
        is_accepted.alias("is_accepted"),
        when(is_accepted, struct(*values)).alias("record"),
        reason.alias("reason"),
        "column_name",
        when(reason.isNotNull(), line).alias("raw"),
    )


def _pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a single-row generator so that it gets its own node in the query plan.

    Downstream filters cannot be pushed through it and recompute it. Each node also gets its own
    generated method, which matters because the JVM only JIT-compiles methods under 8,000 bytes.
    """
    return explode(array(value))


def text_schema(names: Sequence[str]) -> StructType:
    """Build a schema in which every field is a string."""
    return schemas.columns(**dict.fromkeys(names, schemas.TEXT))


def read_csv(
    spark: SparkSession,
    source: FileSet | str,
    schema: StructType,
    scientific: Collection[str] = (),
    keep_empty: bool = False,
    columns: Sequence[str] | None = None,
) -> Records:
    """Read CSV files by column position, skipping headers and adding file path and line number."""
    files = FileSet.of(source)
    parsed_df = parse_csv_lines(
        scan_lines(spark, files), schema, scientific, keep_empty, columns
    )
    return materialize_line_scan(parsed_df, files.root, header=True)
