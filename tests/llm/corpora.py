"""Small test corpora and related helpers. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

from stridebeat.operators.frames import create_literal_df
from tests.support import SPARK_TYPES, assert_same_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc variant row start end length piece ids offset salt count bucket fingerprint component"
    " first kept verdict repeats spans proposed personal_data feature n payload content page"
    " refers_to shard group score rank"
).split()


def generate_text(
    n_words: int, seed: object = 0, syllables: str = "ta ri mon el sha ku ve or"
) -> str:
    """Generate deterministic text from random syllables, with three sentences per line."""
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    words = []
    for i in range(n_words):
        word = "".join(rng.choices(syllable_pool, k=rng.choice([1, 1, 2, 3, 4])))
        word = word.capitalize() if i % 9 == 0 else word
        words.append(
            word + ("." if i % 9 == 8 else "") + ("\n" if i % 27 == 26 else " ")
        )
    return "".join(words).strip()


EDGE_CASE_ROWS = [
    (1, generate_text(120, 1)),
    (1, generate_text(120, 1)),
    (2, None),
    (3, ""),
    (4, " \t\r\n\x0b\x0c "),
    (5, generate_text(30_000, 5)),
    (6, generate_text(120, 1)),
    (7, generate_text(80, 7)),
    (7, generate_text(90, 8)),
    (None, generate_text(70, 9)),
    (None, None),
    (-8, "ÉCOLE İstanbul 数据 😀 a b é \x00 ▁ <|endoftext|> it's 12\x1c3"),
    (2**40, "x" * 20_000),
]


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows with three partitions."""
    return create_literal_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add potentially conflicting columns that operators must tolerate and leave unchanged."""
    extra_columns = {name: lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit(1))})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicate rows and IDs, and extra columns."""
    docs = make_documents(spark, EDGE_CASE_ROWS).withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )
    return with_conflicting_columns(docs)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost on purpose")

    return df.mapInArrow(fail_once, df.schema)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def assert_matches_table_sql(
    actual_df: DataFrame, sql: str, input_dir: str, table: str
) -> None:
    """Assert that column names, types and rows match DuckDB's result for `sql` on one table."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(input_dir, f"{table}.parquet"))).create_view(
            table
        )
        expected = connection.sql(sql)
        expected_types = [SPARK_TYPES[str(data_type)] for data_type in expected.types]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())
