"""Load play events into the three lookup tables and query them by key."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_csv,
    when,
)

from stridebeat.functions.text import null_if_empty, parse_as
from stridebeat.lookup.logs import FILE_ORDER, PLAY_FIELDS, extract_plays
from stridebeat.lookup.model import SONGS_BY_SESSION, SONGS_BY_TITLE, SONGS_BY_USER
from stridebeat.operators.frames import get_input_bytes
from stridebeat.session import run_concurrently
from stridebeat.sinks.exports import CSV_DIALECT
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable, estimate_bucket_count
from stridebeat.sinks.rejects import quarantine
from stridebeat.sources.files import Records

# Maps table columns to source log fields where the names differ.
_SOURCE_FIELDS = {
    "song_title": "song",
    "first_name": "firstname",
    "last_name": "lastname",
}


def cast_to_table_schema(logs: Records, spec: KeyedTableSpec) -> Records:
    """Cast plays to the table schema, rejecting rows with an empty key or an invalid number."""
    plays, typed_columns = extract_plays(logs), {}
    for field in spec.schema:
        source_col = F.col(_SOURCE_FIELDS.get(field.name, field.name))
        cleaned_col = (
            null_if_empty(source_col) if field.name in spec.key else source_col
        )
        typed_columns[field.name] = parse_as(cleaned_col, field.dataType)
    invalid_field = coalesce(
        *[when(col.isNull(), name) for name, col in typed_columns.items()]
    )
    return replace(
        logs,
        folder=None,
        accepted=plays.filter(invalid_field.isNull()).select(
            *FILE_ORDER, *[col.alias(name) for name, col in typed_columns.items()]
        ),
        rejected=plays.filter(invalid_field.isNotNull()).select(
            *FILE_ORDER,
            lit("type").alias("reason"),
            invalid_field.alias("column_name"),
            to_csv(struct(*PLAY_FIELDS), CSV_DIALECT).alias("raw"),
        ),
    )


def load_lookup_table(logs: Records, database: str, spec: KeyedTableSpec) -> KeyedTable:
    """Upsert plays into a keyed table, keeping the last record per key in file order."""
    spark = logs.accepted.sparkSession
    table = KeyedTable(
        spark, database, spec, estimate_bucket_count(get_input_bytes(logs.accepted))
    )
    records = cast_to_table_schema(logs, spec)
    run_concurrently(
        spark,
        lambda: table.upsert(records.accepted, order_by=FILE_ORDER),
        lambda: quarantine(records, database, spec.name),
    )
    return table


def build_key_report(logs: Records, spec: KeyedTableSpec) -> DataFrame:
    """Report primary key uniqueness, key conflicts and partition skew for a lookup table.

    A key is conflicting if its records have different values, so an upsert loses information.
    """
    aggregates = {
        "n_lines": F.sum("n_lines"),
        "n_rows": F.sum("n_rows"),
        "n_conflicting_keys": F.sum("n_conflicting_keys"),
        "n_partitions": count("*"),
        "largest_partition": F.max("n_rows"),
    }
    return (
        cast_to_table_schema(logs, spec)
        .accepted.groupBy(*spec.key)
        .agg(
            count("*").alias("n_lines"),
            count_distinct(struct(*spec.values)).alias("n_versions"),
        )
        .groupBy(*spec.partition_key)
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("*").alias("n_rows"),
            count_if(F.col("n_versions") > 1).alias("n_conflicting_keys"),
        )
        .agg(
            lit(spec.name).alias("table_name"),
            *[coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items()],
        )
    )


def get_song_by_session_item(
    spark: SparkSession, database: str, session_id: int, item: int
) -> DataFrame:
    """Return the artist, title and length of the song at a given position in a session."""
    table = KeyedTable.existing(spark, database, SONGS_BY_SESSION)
    matches = table.lookup(sessionid=session_id, iteminsession=item)
    return matches.select("artist", "song_title", "length")


def get_session_playlist(
    spark: SparkSession, database: str, user_id: int, session_id: int
) -> DataFrame:
    """Return the songs in a user's session in play order, with the user's name."""
    table = KeyedTable.existing(spark, database, SONGS_BY_USER)
    matches = table.lookup(userid=user_id, sessionid=session_id)
    return matches.select("artist", "song_title", "first_name", "last_name")


def get_song_listeners(spark: SparkSession, database: str, title: str) -> DataFrame:
    """Return the names of all users who played `title`, ordered by user id."""
    matches = KeyedTable.existing(spark, database, SONGS_BY_TITLE).lookup(
        song_title=title
    )
    return matches.select("first_name", "last_name", "song_title")
