"""Command registration and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from stridebeat.sinks.loads import APPEND, REPLACE
from stridebeat.sources.files import FileSet, run_context

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Option = tuple[str, dict]


class CommandRegistry:
    """A decorator that registers commands. A handler's docstring is used as its help text."""

    def __init__(self):
        self._declared: list[tuple[str, Sequence[Option], Handler]] = []

    def __call__(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self._declared.append((name, options, handler))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        """Add a subparser for each registered command."""
        for name, options, handler in self._declared:
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(handler=handler)
            for flag, kwargs in options:
                parser.add_argument(flag, **kwargs)


def required(flag: str, help_text: str, **kwargs) -> Option:
    """Define a required option."""
    return flag, {"help": help_text, "required": True, **kwargs}


def optional(flag: str, help_text: str, **kwargs) -> Option:
    """Define an optional flag or a positional argument."""
    return flag, {"help": help_text, **kwargs}


def get_input_files(args: Namespace) -> FileSet:
    """Return the raw input files selected by `FILE_OPTIONS`."""
    return FileSet(args.files, args.prefix).for_runs(get_template_context(args))


def get_template_context(args: Namespace) -> dict[str, object]:
    """Return the prefix template variables for `RUN_TIME_OPTION` (default: current UTC time)."""
    return run_context(args.run_time or datetime.now(UTC))


DATABASE_OPTIONS = (
    required("--database", "the database that holds the tables; created if absent"),
    optional("--database-folder", "where a new database keeps its files"),
)
RUN_TIME_OPTION = optional(
    "--run-time", "fills {year}, {month} ... in prefixes", type=datetime.fromisoformat
)
FILE_OPTIONS = (
    required("--files", "the folder of raw files"),
    optional("--prefix", "read only paths that start like this", default=""),
    RUN_TIME_OPTION,
)
PATHS_FILE_OPTION = optional(
    "--paths-file", "a file that lists one JSON path per column"
)
STRICT_OPTION = optional("--strict", "fail on a malformed record", action="store_true")
STAGING_OPTIONS = (
    *DATABASE_OPTIONS,
    *FILE_OPTIONS,
    optional(
        "--mode",
        "what happens to staged rows",
        choices=[REPLACE, APPEND],
        default=REPLACE,
    ),
    STRICT_OPTION,
)
CHECKPOINT_OPTION = required(
    "--checkpoint", "the shared folder in which this stream keeps its progress"
)
