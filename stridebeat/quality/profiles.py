"""Column profiling for tables and schema drift detection for raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from stridebeat.functions import json_text
from stridebeat.operators.frames import create_literal_df
from stridebeat.sources.inference import explode_json_members


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return each column's type and exact row, non-null and distinct counts in a single scan."""
    profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("n_rows"),
            count(name).alias("n_non_null"),
            count_distinct(name).alias("n_distinct"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def detect_schema_drift(lines: DataFrame, schema: StructType) -> DataFrame:
    """Compare the top-level keys of JSON lines with a declared schema, one row per field.

    `status` is `undeclared` for a field missing from the schema (ignored on load), `unused` for a
    column that is never populated, `mistyped` if some values cannot be cast to the declared type,
    and `ok` otherwise. `first_file` is the first file containing an undeclared or mistyped value.
    """
    field_name = col("field_name")
    value = col("value")
    is_loadable = coalesce(
        *[
            when(
                field_name == field.name,
                expr(json_text.cast_value_sql("value", field.dataType)).isNotNull(),
            )
            for field in schema
        ],
        lit(False),
    )
    observed_df = (
        explode_json_members(lines)
        .filter(value.isNotNull())
        .groupBy(field_name, when(~is_loadable, col("file_path")).alias("unfit_in"))
        .count()
        .groupBy(field_name)
        .agg(
            F.sum("count").alias("n_values"),
            F.sum(when(col("unfit_in").isNotNull(), col("count"))).alias(
                "n_unloadable"
            ),
            F.min("unfit_in").alias("first_file"),
        )
    )
    declared_df = create_literal_df(
        lines.sparkSession,
        [(field.name, field.dataType.simpleString()) for field in schema],
        "field_name string, declared_type string",
    )
    status = (
        when(col("declared_type").isNull(), "undeclared")
        .when(col("n_values") == 0, "unused")
        .when(col("n_unloadable") > 0, "mistyped")
        .otherwise("ok")
    )
    return (
        declared_df.join(observed_df, "field_name", "full")
        .fillna(0)
        .withColumn("status", status)
    )
