"""Read the daily CSV logs and consolidate their play events into one dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stridebeat import schemas
from stridebeat.functions.sql_text import identifier
from stridebeat.scratch import temporary_results
from stridebeat.sinks.exports import export_quoted_csv, read_quoted_csv
from stridebeat.sinks.loads import REPLACE, stage_records
from stridebeat.sinks.tables import TableSpec
from stridebeat.sources.csv_records import parse_csv_lines, read_csv, text_schema
from stridebeat.sources.files import FileSet, Records

CONSOLIDATED = "consolidated"

# Columns of the consolidated dataset, in export order.
PLAY_FIELDS = (
    "artist",
    "firstname",
    "gender",
    "iteminsession",
    "lastname",
    "length",
    "level",
    "location",
    "sessionid",
    "song",
    "userid",
)

# Sort columns that restore source file order.
FILE_ORDER = ("file_path", "line_no")

TYPED_LOGS = TableSpec(
    "csv_events",
    schemas.merge_schemas(schemas.columns(file_path=schemas.TEXT), schemas.CSV_EVENT),
)

_CSV_TEXT_SCHEMA = text_schema(schemas.CSV_EVENT.names)


def read_logs(spark: SparkSession, source: FileSet | str) -> Records:
    """Read the play fields from all log files as non-null strings."""
    return read_csv(
        spark, source, _CSV_TEXT_SCHEMA, keep_empty=True, columns=PLAY_FIELDS
    )


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate numbered log lines, skipping each file's header (line 1)."""
    data_lines = lines.filter(col("line_no") > 1)
    return parse_csv_lines(
        data_lines, _CSV_TEXT_SCHEMA, keep_empty=True, columns=PLAY_FIELDS
    )


def stage_typed_logs(
    spark: SparkSession,
    source: FileSet | str,
    database: str,
    mode: str = REPLACE,
    strict: bool = False,
) -> str:
    """Load the logs into the typed `csv_events` table, recording each row's source file.

    Malformed lines and lines with invalid numbers are quarantined, or fail the load if `strict`.
    """
    with temporary_results(spark):
        records = read_csv(spark, source, schemas.CSV_EVENT, scientific=["ts"])
        return stage_records(records, database, TYPED_LOGS, mode, strict)


def extract_plays(logs: Records) -> DataFrame:
    """Return the file path, line number and raw play fields of rows with a non-empty artist."""
    return logs.accepted.filter(col("artist") != "").select(*FILE_ORDER, *PLAY_FIELDS)


def export_plays(plays: DataFrame, database: str, folder: str | None = None) -> str:
    """Overwrite the consolidated CSV export, using the source field names in the header."""
    export_df = plays.select(*PLAY_FIELDS).withColumnsRenamed(
        schemas.EVENT_SOURCE_FIELD_NAMES
    )
    return export_quoted_csv(export_df, database, CONSOLIDATED, folder)


def read_exported_plays(spark: SparkSession, database: str) -> DataFrame:
    """Read the consolidated export with lowercase column names."""
    return read_quoted_csv(spark, identifier(database, CONSOLIDATED)).toDF(*PLAY_FIELDS)
