"""Command-line interface with one subcommand per job, grouped into modules by domain."""

import argparse
import logging
import sys
from collections.abc import Sequence

from stridebeat.cli import lake, lookup, queries, star, tables
from stridebeat.quality.checks import DataQualityError
from stridebeat.scratch import temporary_results
from stridebeat.session import get_session
from stridebeat.sinks.tables import create_database
from stridebeat.sources.files import MalformedRecordError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stridebeat")
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (star, lake, lookup, tables, queries):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if input is missing or malformed, or a data quality check fails."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stridebeat").setLevel(logging.INFO)
    spark = get_session()
    if "database" in args:
        create_database(spark, args.database, args.database_folder)
    with temporary_results(spark):
        result, failure = None, None
        try:
            result = args.handler(spark, args)
        except DataQualityError as error:
            result, failure = error.report, error
        except (MalformedRecordError, FileNotFoundError) as error:
            failure = error
        if result is not None:
            result.show(args.show, truncate=False)
    if failure is None:
        return 0
    print(f"stridebeat: {failure}", file=sys.stderr)
    return 1
