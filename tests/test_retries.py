"""Retrying a task that fails after producing its output must not lose or duplicate rows."""

import pytest
from pyspark import TaskContext

from stridebeat import schemas
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import with_identity
from stridebeat.sinks import tables
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable
from tests.support import assert_same_rows, sorted_rows, physical_plan

N_ROWS = 8000
SCHEMA = schemas.columns(key=schemas.BIGINT, id=schemas.BIGINT)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, N_ROWS, 1, 4).selectExpr("id % 2 * id AS key", "id")


@pytest.fixture
def flaky(rows):
    """Wrap `rows` so each task fails once after emitting its rows, then reorders them on retry."""

    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise ConnectionError("lost on purpose")
        yield from (batch[::-1] for batch in batches)

    return rows.mapInArrow(fail_once, SCHEMA)


@pytest.mark.parametrize("write", [tables.append_rows, tables.replace_rows])
def test_table_writes_are_retry_safe(spark, database, rows, flaky, write):
    table = tables.create_table(spark, database, tables.TableSpec("numbers", SCHEMA))
    write(flaky, table)
    assert_same_rows(spark.table(table), rows)


def test_upserts_are_retry_safe(spark, database, rows, flaky):
    table = KeyedTable(
        spark, database, KeyedTableSpec("numbers", SCHEMA, ("key",), ("id",))
    )
    for _ in range(2):
        table.upsert(flaky)
        assert_same_rows(table.read(), rows)


def test_identity_keys_are_retry_safe(rows, flaky):
    numbered_df = with_identity(flaky, "number")
    assert sorted_rows(numbered_df.select("number")) == [(n,) for n in range(N_ROWS)]
    assert_same_rows(numbered_df.drop("number"), rows)


def test_salted_join_is_retry_safe(spark, no_broadcast, rows, flaky):
    joined = spread_join(flaky, spark.range(N_ROWS).toDF("key"), ["key"], unique=True)
    assert "_left_share" in physical_plan(joined)
    assert_same_rows(joined, rows)
