"""Commands that run custom SQL, loads and data quality checks on stored tables.

An orchestrator can compose these into a custom pipeline, with one command per task.
"""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridebeat.cli.options import (
    DATABASE_OPTIONS,
    PATHS_FILE_OPTION,
    STAGING_OPTIONS,
    CommandRegistry,
    get_input_files,
    optional,
    required,
)
from stridebeat.functions.sql_text import identifier
from stridebeat.lake.zones import Lake
from stridebeat.operators.frames import union_all
from stridebeat.plans.warehouse import create_star_schema
from stridebeat.quality import checks
from stridebeat.scratch import materialize
from stridebeat.sinks.compaction import TARGET_BYTES, compact_table, sort_table
from stridebeat.sinks.loads import (
    APPEND,
    TRUNCATE_INSERT,
    load_dimension,
    load_fact,
    stage_json,
)
from stridebeat.sinks.tables import TableSpec, drop_tables, use_database
from stridebeat.star.model import VARIANTS

command = CommandRegistry()

_STORED_TABLE_OPTIONS = (
    *DATABASE_OPTIONS,
    optional(
        "--variant", "first declare this star schema's tables", choices=list(VARIANTS)
    ),
    optional("--root", "first declare the tables of the lake in this folder"),
)
_STAR_SCHEMA_OPTIONS = (
    *DATABASE_OPTIONS,
    required("--variant", "which star schema", choices=list(VARIANTS)),
)
_SQL_OPTION = required(
    "--sql", "a Spark SQL query, in which bare table names are the database's"
)
_TABLE_OPTION = required("--table", "the table to write")


def _init_database(spark: SparkSession, args: Namespace) -> None:
    """Set the current database and register tables, as needed by sessions without a metastore."""
    use_database(spark, args.database)
    if args.variant:
        create_star_schema(spark, args.database, args.variant)
    if args.root:
        Lake(spark, args.root, args.database).register_all()


def _enforce_checks(
    report: DataFrame, validate: Callable[[DataFrame], None]
) -> DataFrame:
    report = materialize(report)
    validate(report)
    return report


def _parse_expected_count(text: str) -> tuple[str, int]:
    table_name, _, count = text.partition("=")
    return table_name, int(count)


@command("sql", *_STORED_TABLE_OPTIONS, _SQL_OPTION)
def _sql(spark, args):
    """Run a query on the stored tables."""
    _init_database(spark, args)
    return spark.sql(args.sql)


@command(
    "stage-json",
    *STAGING_OPTIONS,
    _TABLE_OPTION,
    required("--columns", "the table's columns, as in 'id bigint, name string'"),
    PATHS_FILE_OPTION,
    optional(
        "--whole-files",
        "each file is one record, not one per line",
        action="store_true",
    ),
)
def _stage_json(spark, args):
    """Load JSON files into a custom table, mapping columns by key name or with a paths file."""
    spec = TableSpec(args.table, StructType.fromDDL(args.columns))
    files = get_input_files(args)
    stage_json(
        spark,
        files,
        args.database,
        spec,
        args.paths_file,
        args.whole_files,
        args.mode,
        args.strict,
    )


@command(
    "load-fact",
    *_STORED_TABLE_OPTIONS,
    _TABLE_OPTION,
    _SQL_OPTION,
    optional("--columns", "the columns to fill, if not all in their order", nargs="+"),
    optional(
        "--skip-existing-on",
        "skip rows stored with these values",
        nargs="+",
        default=(),
    ),
)
def _load_fact(spark, args):
    """Append query results to a fact table."""
    _init_database(spark, args)
    table = identifier(args.database, args.table)
    load_fact(spark.sql(args.sql), table, args.columns, args.skip_existing_on)


@command(
    "load-dimension",
    *_STORED_TABLE_OPTIONS,
    _TABLE_OPTION,
    _SQL_OPTION,
    optional(
        "--mode",
        "whether old rows stay",
        choices=[APPEND, TRUNCATE_INSERT],
        default=APPEND,
    ),
)
def _load_dimension(spark, args):
    """Load query results into a dimension table."""
    _init_database(spark, args)
    load_dimension(
        spark.sql(args.sql), identifier(args.database, args.table), args.mode
    )


@command(
    "compact",
    *_STORED_TABLE_OPTIONS,
    _TABLE_OPTION,
    optional(
        "--target-bytes", "the size of a merged file", type=int, default=TARGET_BYTES
    ),
)
def _compact(spark, args):
    """Compact partitions that have accumulated small files from repeated appends."""
    _init_database(spark, args)
    return compact_table(
        spark, identifier(args.database, args.table), args.target_bytes
    )


@command(
    "sort",
    *_STORED_TABLE_OPTIONS,
    _TABLE_OPTION,
    required("--order-by", "the sort columns", nargs="+"),
)
def _sort(spark, args):
    """Rewrite a table as large, sorted files to enable data skipping on the sort columns."""
    _init_database(spark, args)
    sort_table(spark, identifier(args.database, args.table), args.order_by)


@command(
    "drop",
    *_STORED_TABLE_OPTIONS,
    required("--tables", "the tables to drop", nargs="+"),
)
def _drop(spark, args):
    """Drop tables and delete their data. Landing table files are preserved."""
    _init_database(spark, args)
    drop_tables(spark, args.database, args.tables)


@command(
    "check-not-empty",
    *_STORED_TABLE_OPTIONS,
    required("--tables", "the tables to count", nargs="+"),
)
def _check_not_empty(spark, args):
    """Fail if any of the listed tables is empty."""
    _init_database(spark, args)
    report = checks.check_not_empty(spark, args.database, args.tables)
    return _enforce_checks(report, checks.require_not_empty)


@command(
    "check-row-counts",
    *_STORED_TABLE_OPTIONS,
    required(
        "--expect",
        "the sizes",
        nargs="+",
        type=_parse_expected_count,
        metavar="TABLE=ROWS",
    ),
)
def _check_row_counts(spark, args):
    """Fail if a table does not have the expected number of rows."""
    _init_database(spark, args)
    report = checks.check_row_counts(spark, args.database, dict(args.expect))
    return _enforce_checks(report, checks.require_row_counts)


@command(
    "check-sql",
    *_STORED_TABLE_OPTIONS,
    required("--cases", "a JSON list of {name, sql, expected}"),
)
def _check_sql(spark, args):
    """Fail if any SQL test case in a file does not return its expected result."""
    _init_database(spark, args)
    report = checks.check_sql_cases(spark, checks.read_sql_cases(spark, args.cases))
    return _enforce_checks(report, checks.require_sql_cases)


@command("check-constraints", *_STAR_SCHEMA_OPTIONS)
def _check_constraints(spark, args):
    """Fail if a star-schema table violates a maximum length or NOT NULL constraint."""
    tables = create_star_schema(spark, args.database, args.variant)
    report = union_all(
        checks.check_constraints(spark.table(tables[name]), spec)
        for name, spec in VARIANTS[args.variant].items()
        if spec.max_bytes or spec.required
    )
    return _enforce_checks(report, checks.require_constraints)


@command("check-unique-keys", *_STAR_SCHEMA_OPTIONS)
def _check_unique_keys(spark, args):
    """Fail if a star-schema table has duplicate values for its declared key."""
    tables = create_star_schema(spark, args.database, args.variant)
    report = union_all(
        checks.check_unique_key(spark.table(tables[name]), spec)
        for name, spec in VARIANTS[args.variant].items()
        if spec.key
    )
    return _enforce_checks(report, checks.require_unique_keys)
