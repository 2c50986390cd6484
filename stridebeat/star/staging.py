"""Load raw event logs and song files into their staging tables."""

from pyspark.sql import SparkSession

from stridebeat import schemas
from stridebeat.sinks.loads import REPLACE, stage_json
from stridebeat.sinks.tables import TableSpec
from stridebeat.sources.files import FileSet, Records
from stridebeat.sources.json_records import read_json, read_paths_file, top_level_paths
from stridebeat.star.model import HOURLY

EVENT_PATHS = top_level_paths(schemas.EVENT, schemas.EVENT_SOURCE_FIELD_NAMES)


def with_provenance(spec: TableSpec) -> TableSpec:
    """Return a staging table spec with added source file and line number columns."""
    provenance_schema = schemas.select_fields(schemas.RAW_LINE, *Records.PLACE)
    return TableSpec(spec.name, schemas.merge_schemas(provenance_schema, spec.schema))


def resolve_event_paths(spark: SparkSession, paths_file: str | None) -> list[str]:
    """Return each event column's JSON path from `paths_file`, defaulting to `EVENT_PATHS`."""
    return read_paths_file(spark, paths_file) if paths_file else EVENT_PATHS


def read_events(
    spark: SparkSession, source: FileSet | str, paths_file: str | None = None
) -> Records:
    """Parse JSON Lines event logs using the JSON paths from `resolve_event_paths`."""
    return read_json(
        spark, source, schemas.EVENT, resolve_event_paths(spark, paths_file)
    )


def read_songs(spark: SparkSession, source: FileSet | str) -> Records:
    """Parse song files containing one JSON record each, matching keys by name."""
    return read_json(spark, source, schemas.SONG, whole_files=True)


def stage_events(
    spark: SparkSession,
    source: FileSet | str,
    database: str,
    paths_file: str | None = None,
    mode: str = REPLACE,
    strict: bool = False,
    spec: TableSpec = HOURLY["staging_events"],
) -> str:
    """Load event logs into their staging table, and return its name."""
    json_paths = resolve_event_paths(spark, paths_file)
    return stage_json(
        spark, source, database, spec, json_paths, mode=mode, strict=strict
    )


def stage_songs(
    spark: SparkSession,
    source: FileSet | str,
    database: str,
    mode: str = REPLACE,
    strict: bool = False,
    spec: TableSpec = HOURLY["staging_songs"],
) -> str:
    """Load song files into their staging table, and return its name."""
    return stage_json(
        spark, source, database, spec, whole_files=True, mode=mode, strict=strict
    )
