"""User-defined SQL jobs that publish zone tables."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from stridebeat import storage
from stridebeat.lake.model import LANDING_TABLES, TABLES, ZoneTable
from stridebeat.lake.zones import Lake
from stridebeat.operators.custom import run_sql
from stridebeat.quality.rules import Rule


@dataclass(frozen=True)
class SqlJob:
    """A job that publishes the result of `sql` as table `name`, in `folder` under the lake root.

    `inputs` maps each alias used in the SQL to a catalog table.
    """

    name: str
    folder: str
    sql: str
    inputs: Mapping[str, str]
    compression: str = "none"


def read_sql_jobs(spark: SparkSession, path: str) -> list[SqlJob]:
    """Read job definitions from a JSON file containing an array of objects with `SqlJob` fields."""
    return [SqlJob(**job) for job in json.loads(storage.read_text(spark, path))]


def run_sql_job(
    lake: Lake, job: SqlJob, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Run a job's SQL, publish the result as a JSON table, and return it.

    `rules` overrides the lake's data quality rules. A missing input fails the job before any
    write. A rerun overwrites both the data and the schema.
    """
    _validate_target(job)
    lake = lake if rules is None else replace(lake, rules=rules)
    inputs = {alias: lake.read_named(name) for alias, name in job.inputs.items()}
    result_df = run_sql(lake.spark, job.sql, inputs)
    return lake.publish(
        ZoneTable(job.name, job.folder, result_df.schema, job.compression), result_df
    )


def _validate_target(job: SqlJob) -> None:
    """Reject a target that is outside the lake, is a landing table or collides with another table."""
    folder = PurePosixPath(job.folder)
    if folder.is_absolute() or ".." in folder.parts:
        raise ValueError(f"the folder {job.folder} does not lie below the lake's root")
    for table in TABLES.values():
        table_folder = PurePosixPath(table.folder)
        overlaps = folder.is_relative_to(table_folder) or table_folder.is_relative_to(
            folder
        )
        is_rebuild = (job.name, folder) == (
            table.name,
            table_folder,
        ) and table not in LANDING_TABLES
        if (overlaps or job.name == table.name) and not is_rebuild:
            raise ValueError(
                f"{job.name} in {job.folder} would collide with {table.name}"
            )
