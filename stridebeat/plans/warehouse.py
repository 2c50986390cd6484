"""Build the song-play star schema from raw files in one batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stridebeat.operators.frames import create_literal_df
from stridebeat.quality.checks import read_catalog_tables, count_rows
from stridebeat.scratch import temporary_results
from stridebeat.session import run_concurrently
from stridebeat.sinks.loads import (
    REPLACE,
    load_dimension,
    load_fact,
    publish_table,
    stage_records,
)
from stridebeat.sinks.rejects import rejects_of
from stridebeat.sinks.tables import (
    TableSpec,
    create_database,
    create_table,
    reset_tables,
)
from stridebeat.sources.files import FileSet
from stridebeat.star import transforms
from stridebeat.star.model import VARIANTS, WAREHOUSE
from stridebeat.star.staging import read_events, read_songs

_TABLES_WITH_QUARANTINE = ("staging_events", "staging_songs", "songplays")


def _get_table_specs(variant: str) -> list[TableSpec]:
    if variant not in VARIANTS:
        raise ValueError(
            f"unknown variant {variant!r}; use one of {', '.join(VARIANTS)}"
        )
    return list(VARIANTS[variant].values())


def create_star_schema(
    spark: SparkSession, database: str, variant: str
) -> dict[str, str]:
    """Create a variant's seven tables if they do not exist, and return their qualified names."""
    create_database(spark, database)
    return {
        spec.name: create_table(spark, database, spec)
        for spec in _get_table_specs(variant)
    }


def reset_star_schema(
    spark: SparkSession, database: str, variant: str
) -> dict[str, str]:
    """Drop and recreate a variant's seven tables. Other tables are unaffected."""
    reset_tables(spark, create_database(spark, database), _get_table_specs(variant))
    return create_star_schema(spark, database, variant)


def reset_with_report(spark: SparkSession, database: str, variant: str) -> DataFrame:
    """Reset a variant and return each table's schema summary and row counts before and after."""

    def get_row_counts(tables: dict[str, str]) -> dict[str, int]:
        table_dfs = {name: spark.table(table) for name, table in tables.items()}
        return dict(count_rows(table_dfs).collect())

    before = get_row_counts(create_star_schema(spark, database, variant))
    tables = reset_star_schema(spark, database, variant)
    after = get_row_counts(tables)
    columns = {name: spark.table(table).columns for name, table in tables.items()}
    return create_literal_df(
        spark,
        [
            (variant, t, len(columns[t]), columns[t][0], before[t], after[t])
            for t in tables
        ],
        "variant string, table_name string, n_columns int, first_column string,"
        " rows_before bigint, rows_after bigint",
    )


def load_warehouse(
    spark: SparkSession,
    logs: FileSet | str,
    songs: FileSet | str,
    database: str,
    paths_file: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reset the warehouse, stage both feeds, and load the fact table and four dimensions.

    Both feeds are parsed before the reset, so unreadable input leaves the existing warehouse
    intact. Malformed records and facts missing a required value are written to `<table>_rejects`.
    Returns each table's loaded and rejected row counts.
    """
    with temporary_results(spark):
        raw_events, raw_songs = run_concurrently(
            spark,
            lambda: read_events(spark, logs, paths_file),
            lambda: read_songs(spark, songs),
        )
        if strict:
            raw_events.require_clean()
            raw_songs.require_clean()
        tables = reset_star_schema(spark, database, "warehouse")
        stage = partial(stage_records, keep_other_rejects=False)
        run_concurrently(
            spark,
            lambda: stage(raw_events, database, WAREHOUSE["staging_events"]),
            lambda: stage(raw_songs, database, WAREHOUSE["staging_songs"]),
        )
    events_df = spark.table(tables["staging_events"])
    songs_df = spark.table(tables["staging_songs"])

    def load_songplays() -> None:
        with temporary_results(spark):
            candidates_df = transforms.build_candidates_with_ids(events_df, songs_df)
            rejected_df = transforms.filter_incomplete_songplays(
                candidates_df.drop("songplay_id")
            )
            publish_table(
                rejected_df.hint("rebalance"),
                database,
                rejects_of("songplays"),
                REPLACE,
            )
            load_fact(
                transforms.filter_complete_songplays(candidates_df), tables["songplays"]
            )

    run_concurrently(
        spark,
        load_songplays,
        lambda: load_dimension(
            transforms.build_active_users(events_df), tables["users"]
        ),
        lambda: load_dimension(
            transforms.build_song_dimension(songs_df), tables["songs"]
        ),
        lambda: load_dimension(
            transforms.build_artist_dimension(songs_df), tables["artists"]
        ),
        lambda: load_dimension(
            transforms.build_warehouse_time_dimension(events_df), tables["time"]
        ),
    )
    table_names = [*WAREHOUSE, *map(rejects_of, _TABLES_WITH_QUARANTINE)]
    counts = dict(
        count_rows(read_catalog_tables(spark, database, table_names)).collect()
    )
    return create_literal_df(
        spark,
        [(name, counts[name], counts.get(rejects_of(name), 0)) for name in WAREHOUSE],
        "table_name string, n_rows bigint, n_rejected bigint",
    )
