"""Schema inference for JSON Lines files.

Spark's built-in inference fails on keys that differ only in case; this module merges them into
one field. Every line is scanned, so rare fields and types are never missed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    col,
    count,
    explode,
    expr,
    get_json_object,
    lit,
    lower,
    parse_json,
    substr,
    transform_keys,
    when,
)
from pyspark.sql.types import DataType, StructType

from stridebeat.functions import json_text
from stridebeat.functions.sql_text import identifier, quote_literal
from stridebeat.functions.text import parse_as
from stridebeat.sources.files import FileSet, scan_lines
from stridebeat.sources.json_records import parse_json_lines

# A feed with more distinct keys than this encodes data in its keys and is not tabular.
MAX_COLUMNS = 10_000


def explode_json_members(lines: DataFrame) -> DataFrame:
    """Explode the top-level members of `line` into lowercase `field_name` and tagged `value`."""
    members_df = lines.select("*", explode(expr(json_text.parse_object_sql("line"))))
    return members_df.withColumn("field_name", lower(substr("key", lit(2)))).drop(
        "line", "key"
    )


def infer_json_fields(spark: SparkSession, source: FileSet | str) -> DataFrame:
    """Return the lowercase `field_name`, `inferred_type` and `n_non_null` of each top-level key.

    The type is bigint, double, boolean, struct or array if all values share it. A mix of integers
    and doubles widens to double. Text, other mixed types and all-null fields are strings.
    """
    type_counts_df = (
        explode_json_members(scan_lines(spark, FileSet.of(source)))
        .groupBy("field_name", expr(json_text.infer_type_sql("value")).alias("kind"))
        .agg(count("value").alias("n_values"))
    )
    inferred_type = (
        when(F.min("kind") == F.max("kind"), F.min("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_counts_df.groupBy("field_name").agg(
        inferred_type.alias("inferred_type"), F.sum("n_values").alias("n_non_null")
    )


def read_json_inferred(spark: SparkSession, source: FileSet | str) -> DataFrame:
    """Read every JSON object in the files, with one column per inferred field, sorted by name.

    Nested objects and arrays become variant columns.
    """
    objects_df = scan_lines(spark, FileSet.of(source)).select(_parse_object_members())
    return objects_df.select(*_infer_columns(spark, source, parse_json).values())


def select_typed_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Select fields from the output of `read_json_inferred` and cast them to match `schema`.

    Values that cannot be parsed as the target type, and missing fields, become null.
    """

    def cast_field(name: str, data_type: DataType) -> Column:
        if name not in df.columns:
            return lit(None).cast(data_type)
        value = col(identifier(name))
        inferred_type = df.schema[name].dataType
        return (
            value
            if inferred_type == data_type
            else parse_as(value.cast("string"), data_type)
        )

    return df.select(
        *[cast_field(f.name.lower(), f.dataType).alias(f.name) for f in schema]
    )


def read_json_widened(
    spark: SparkSession, source: FileSet | str, schema: StructType
) -> DataFrame:
    """Read records that pass strict validation against `schema`, appending undeclared fields.

    Undeclared objects and arrays become JSON strings, which every file format can store.
    """
    declared_names = {name.lower() for name in schema.names}
    inferred_cols = _infer_columns(
        spark, source, lambda text: get_json_object(text, "$")
    )
    objects_df = scan_lines(spark, FileSet.of(source)).select(
        "line", _parse_object_members()
    )
    accepted_df = parse_json_lines(objects_df, schema).filter(col("is_accepted"))
    return accepted_df.select(
        "record.*",
        *[inferred_cols[n] for n in inferred_cols if n not in declared_names],
    )


def _parse_object_members() -> Column:
    """Parse `line` into a `members` map with lowercase keys, dropping non-object lines."""
    members = transform_keys(
        expr(json_text.parse_object_sql("line")), lambda key, _: lower(key)
    )
    return explode(array_compact(array(members))).alias("members")


def _infer_columns(
    spark: SparkSession,
    source: FileSet | str,
    convert_nested: Callable[[Column], Column],
) -> dict[str, Column]:
    """Map each inferred field, sorted by name, to an expression that reads it from `members`."""
    fields = (
        infer_json_fields(spark, source).orderBy("field_name").take(MAX_COLUMNS + 1)
    )
    if len(fields) > MAX_COLUMNS:
        raise ValueError(f"the files have more than {MAX_COLUMNS} distinct keys")

    def extract_field(name: str, data_type: str) -> Column:
        text = expr(
            json_text.untag_value_sql(
                f"members[{quote_literal(json_text.STRING_TAG + name)}]"
            )
        )
        is_nested = data_type in ("struct", "array")
        return (convert_nested(text) if is_nested else text.try_cast(data_type)).alias(
            name
        )

    return {name: extract_field(name, data_type) for name, data_type, _ in fields}
