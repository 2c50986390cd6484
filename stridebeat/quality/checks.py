"""Data quality checks that return reports, and quality gates that raise on failed checks.

A check always returns its full report, so that one failure does not hide the others.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    format_string,
    inline,
    lit,
    octet_length,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import NullType, NumericType

from stridebeat import storage
from stridebeat.functions.sql_text import identifier
from stridebeat.operators.custom import run_sql
from stridebeat.operators.frames import create_literal_df, union_all
from stridebeat.sinks.tables import TableSpec


class DataQualityError(ValueError):
    """Raised when a quality gate finds failed checks. `report` holds the full check report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class SqlTestCase:
    """A scalar SQL query and its expected result."""

    name: str
    sql: str
    expected: object


def raise_on_failure(
    report: DataFrame, has_failed: Column, label: Column, message: str
) -> None:
    """Raise `DataQualityError` if any check failed, listing the `label` of each failure."""
    failures = report.filter(has_failed).select(label).distinct().collect()
    if failures:
        raise DataQualityError(
            f"{message}: {', '.join(sorted(row[0] for row in failures))}", report
        )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `n_rows` for each table in a single query."""
    return union_all(
        df.agg(lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def read_catalog_tables(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> dict[str, DataFrame]:
    """Read the given tables from a database, keyed by table name."""
    return {name: spark.table(identifier(database, name)) for name in table_names}


def check_not_empty(
    spark: SparkSession, database: str, table_names: Sequence[str]
) -> DataFrame:
    """Count the rows in each listed table and flag the first empty one as `first_failure`."""
    position = array_position(lit(list(table_names)), col("table_name")).cast("int")
    counts_df = count_rows(read_catalog_tables(spark, database, table_names)).select(
        position.alias("position"),
        "table_name",
        "n_rows",
        (col("n_rows") > 0).alias("passed"),
    )
    # The window input is small: one row per listed table.
    is_first = row_number().over(Window.partitionBy("passed").orderBy("position")) == 1
    return counts_df.withColumn("first_failure", ~col("passed") & is_first)


def require_not_empty(report: DataFrame) -> None:
    """Raise `DataQualityError` for the first empty table in a `check_not_empty` report."""
    raise_on_failure(report, col("first_failure"), col("table_name"), "empty table")


def compare_row_counts(counts_df: DataFrame, expected: Mapping[str, int]) -> DataFrame:
    """Compare `(table_name, n_rows)` with the expected counts; a table with no count fails."""
    expected_df = create_literal_df(
        counts_df.sparkSession, expected.items(), "table_name string, expected bigint"
    )
    return expected_df.join(counts_df, "table_name", "left").select(
        "table_name",
        col("n_rows").alias("observed"),
        "expected",
        (col("n_rows") - col("expected")).alias("difference"),
        col("n_rows").eqNullSafe(col("expected")).alias("passed"),
    )


def check_row_counts(
    spark: SparkSession, database: str, expected: Mapping[str, int]
) -> DataFrame:
    """Compare the row counts of catalog tables with the expected counts."""
    return compare_row_counts(
        count_rows(read_catalog_tables(spark, database, list(expected))), expected
    )


def require_row_counts(report: DataFrame) -> None:
    """Raise `DataQualityError` listing any tables with a row count mismatch."""
    raise_on_failure(
        report, ~col("passed"), col("table_name"), "unexpected row count in"
    )


def read_sql_cases(spark: SparkSession, path: str) -> list[SqlTestCase]:
    """Read test cases from a JSON file of the form `[{"name": ..., "sql": ..., "expected": ...}]`."""
    return [SqlTestCase(**case) for case in json.loads(storage.read_text(spark, path))]


def check_sql_cases(
    spark: SparkSession,
    cases: Sequence[SqlTestCase],
    inputs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run SQL test cases against catalog tables or named `inputs` and check each scalar result.

    A query that returns no rows yields null, and one that returns multiple rows raises an error.
    Each case is compared in its native type. If the report mixes incompatible types, such as
    numbers and dates, the reported values are cast to strings.
    """

    def evaluate_case(case: SqlTestCase) -> DataFrame:
        query = f"SELECT (\n{case.sql.strip().rstrip(';')}\n) AS observed"
        return run_sql(spark, query, inputs or {}).select(
            lit(case.name).alias("case_name"),
            "observed",
            _typed_literal(case.expected).alias("expected"),
            col("observed").eqNullSafe(case.expected).alias("passed"),
        )

    results = [evaluate_case(case) for case in cases]
    value_columns = ("observed", "expected")
    types = {df.schema[name].dataType for df in results for name in value_columns} - {
        NullType()
    }
    if len(types) > 1 and not all(
        isinstance(data_type, NumericType) for data_type in types
    ):
        string_casts = {name: col(name).cast("string") for name in value_columns}
        results = [df.withColumns(string_casts) for df in results]
    return union_all(results)


def _typed_literal(value: object) -> Column:
    return lit(value).cast("bigint") if type(value) is int else lit(value)


def require_sql_cases(report: DataFrame) -> None:
    """Raise `DataQualityError` listing any failed SQL test cases."""
    raise_on_failure(report, ~col("passed"), col("case_name"), "failed SQL cases")


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count violations of each byte-length and NOT NULL constraint in `spec` in a single pass."""
    constraints = [
        (name, "max_bytes", octet_length(name) > limit)
        for name, limit in spec.max_bytes.items()
    ] + [(name, "not_null", col(name).isNull()) for name in spec.required]
    if not constraints:
        raise ValueError(f"{spec.name} declares no constraints")
    result_structs = [
        struct(
            lit(spec.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(rule).alias("rule"),
            F.count("*").alias("n_checked"),
            count_if(is_violation).alias("n_violations"),
        )
        for name, rule, is_violation in constraints
    ]
    return (
        df.agg(array(*result_structs).alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("passed", col("n_violations") == 0)
    )


def require_constraints(report: DataFrame) -> None:
    """Raise `DataQualityError` listing any violated constraints."""
    label = format_string("%s.%s (%s)", "table_name", "column_name", "rule")
    raise_on_failure(report, ~col("passed"), label, "broken constraints")


def _row_count(df: DataFrame) -> Column:
    """Return a row count aggregate, weighted by `n_copies` if `df` has that column."""
    return F.sum("n_copies") if "n_copies" in df.columns else F.count("*")


def check_unique_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the duplicate non-null values of the table's declared key, with their row counts."""
    return (
        df.filter(col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(_row_count(df).alias("n_rows"))
        .filter(col("n_rows") > 1)
        .select(
            lit(spec.name).alias("table_name"),
            col(spec.key).cast("string").alias("key_value"),
            "n_rows",
        )
    )


def require_unique_keys(report: DataFrame) -> None:
    """Raise `DataQualityError` listing any tables with duplicate keys."""
    raise_on_failure(report, col("n_rows") > 1, col("table_name"), "repeated keys in")


def check_dimension_join(
    fact_df: DataFrame, dim_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Check a fact-to-dimension join on the declared key for orphaned rows and fan-out.

    An inner join drops fact rows with a null or unmatched key and duplicates those that match
    multiple dimension rows. Both sides are pre-aggregated by key to avoid the row-level join.
    """
    join_key = col(spec.key)
    n_facts = col("n_facts")
    n_matches = col("n_matches")
    fact_key_counts = fact_df.groupBy(join_key).agg(
        _row_count(fact_df).alias("n_facts")
    )
    dim_key_counts = dim_df.groupBy(join_key).agg(_row_count(dim_df).alias("n_matches"))
    metrics = {
        "n_fact_rows": n_facts,
        "n_without_key": when(join_key.isNull(), n_facts),
        "n_orphaned": when(join_key.isNotNull() & n_matches.isNull(), n_facts),
        "n_multiplied": when(n_matches > 1, n_facts),
        "n_joined_rows": n_facts * n_matches,
    }
    return (
        fact_key_counts.join(dim_key_counts, spec.key, "left")
        .agg(
            lit(spec.name).alias("table_name"),
            *[
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in metrics.items()
            ],
        )
        .withColumn("passed", col("n_orphaned") + col("n_multiplied") == 0)
    )


def require_dimension_joins(report: DataFrame) -> None:
    """Raise `DataQualityError` listing any dimensions that cause orphaned fact rows or fan-out."""
    raise_on_failure(
        report, ~col("passed"), col("table_name"), "facts are orphaned or multiplied by"
    )
