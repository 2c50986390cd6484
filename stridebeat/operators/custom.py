"""User-defined transforms, supplied as a row predicate or as SQL."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import struct, udf

from stridebeat.functions.sql_text import identifier

RowRule = Callable[[Column], Column]


def filter_rows(df: DataFrame, predicate: RowRule) -> DataFrame:
    """Filter by `predicate`, which receives the row as a struct: `lambda row: row["x"] != 0`.

    The predicate builds a Spark expression, so it is pushed down to the file scan like any other
    filter. Rows for which it evaluates to null are dropped.
    """
    return df.filter(predicate(struct(*[identifier(name) for name in df.columns])))


def python_rule(predicate: Callable[[Row], object]) -> RowRule:
    """Wrap a Python predicate as a UDF for `filter_rows`, for logic with no Spark equivalent."""
    return udf(lambda row: bool(predicate(row)), "boolean", useArrow=True)


def run_sql(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SELECT statement that can reference each DataFrame in `inputs` by its key.

    The aliases are scoped to this statement, so no session views are replaced or leaked.
    Catalog tables can be referenced as usual.
    """
    query = query.strip().rstrip(";")
    if not inputs:
        return spark.sql(query)
    dfs_by_placeholder = {f"input_{i}": df for i, df in enumerate(inputs.values())}
    ctes = ", ".join(
        f"{identifier(alias)} AS (SELECT * FROM {{{placeholder}}})"
        for alias, placeholder in zip(inputs, dfs_by_placeholder)
    )
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **dfs_by_placeholder)
