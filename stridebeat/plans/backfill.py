"""Backfill daily partitions of the fact table, for example after the song catalogue has grown."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract

from stridebeat import schemas
from stridebeat.scratch import temporary_results
from stridebeat.sinks.rejects import quarantine
from stridebeat.sinks.tables import (
    TableSpec,
    create_database,
    create_table,
    replace_partitions,
)
from stridebeat.sources.files import FileSet, run_context
from stridebeat.sources.json_records import read_json
from stridebeat.star.model import SONGPLAYS_BY_DAY
from stridebeat.star.staging import EVENT_PATHS
from stridebeat.star.transforms import all_songplays

# Path template for daily logs, relative to the log folder, and the regex that extracts the date.
_DAY_TEMPLATE = "{year}/{month}/{date}"
_DAY_IN_PATH = r"^\d{4}/\d{2}/(\d{4}-\d{2}-\d{2})"


def backfill_days(
    events: DataFrame,
    songs: DataFrame,
    database: str,
    first_day: date = date.min,
    last_day: date = date.max,
    spec: TableSpec = SONGPLAYS_BY_DAY,
) -> str:
    """Rebuild the `log_date` partitions from `first_day` to `last_day` inclusive (default: all).

    Only those days are read and overwritten, in a single job, and existing partitions that no
    longer have plays are cleared. An interrupted backfill is safe to rerun. `spec` may define a
    subset of the fact columns. Returns the table name.
    """
    if first_day > last_day:
        raise ValueError(
            f"the range starts on {first_day}, after its last day {last_day}"
        )
    spark = events.sparkSession
    table = create_table(spark, create_database(spark, database), spec)
    start = first_day.isoformat()
    end = last_day.isoformat()
    existing_days = [
        row.partition.removeprefix("log_date=")
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]
    in_range_df = events.filter(col("log_date").between(start, end))
    facts_df = all_songplays(in_range_df, songs, keep=["log_date"]).select(
        spec.schema.names
    )
    replace_partitions(
        facts_df.hint("rebalance", "log_date"),
        table,
        expected=[day for day in existing_days if start <= day <= end],
    )
    return table


def backfill_from_logs(
    log_folder: str, songs: DataFrame, database: str, first_day: date, last_day: date
) -> str:
    """Run `backfill_days` on raw JSON logs with paths matching `YYYY/MM/YYYY-MM-DD*`.

    Only files in the date range are read, in a single scan. Malformed lines are quarantined, and
    rejects from earlier backfills of other days are preserved.
    """
    spark = songs.sparkSession
    days = map(
        datetime.fromordinal, range(first_day.toordinal(), last_day.toordinal() + 1)
    )
    files = FileSet(log_folder, _DAY_TEMPLATE).for_runs(*map(run_context, days))
    # Fail fast: a wrong path would look like days with no plays and clear their partitions.
    if not files.patterns(spark):
        raise FileNotFoundError(
            f"{log_folder} has no logs from {first_day} to {last_day}"
        )
    with temporary_results(spark):
        records = read_json(spark, files, schemas.EVENT, EVENT_PATHS)
        quarantine(records, create_database(spark, database), SONGPLAYS_BY_DAY.name)
        log_date = regexp_extract("file_path", _DAY_IN_PATH, 1).cast("date")
        events_df = records.accepted.withColumn("log_date", log_date)
        return backfill_days(events_df, songs, database, first_day, last_day)
