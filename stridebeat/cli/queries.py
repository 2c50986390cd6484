"""Commands that list and run the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stridebeat.cli.options import CommandRegistry, optional, required
from stridebeat.lake import queries as lake
from stridebeat.listening import queries as listening
from stridebeat.lookup import queries as lookup
from stridebeat.motion import queries as motion
from stridebeat.quality import queries as quality
from stridebeat.scratch import materialize
from stridebeat.star import queries as star

command = CommandRegistry()


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each domain's `queries` module, keyed by name."""
    return {
        name: query_fn
        for module in (star, lake, lookup, quality, listening, motion)
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


@command("list-queries")
def _list_queries(spark, args):
    """List the built-in queries and their descriptions."""
    for name, query_fn in get_builtin_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command(
    "query",
    optional(
        "name",
        "one of: %(choices)s",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
    ),
    required("--data", "the data folder of Parquet inputs"),
    optional("--output", "a new folder for the whole result as Parquet"),
    optional("--enforce", "for a check, fail if it does not pass", action="store_true"),
)
def _query(spark, args):
    """Run a built-in query."""
    if args.enforce and args.name not in quality.QUALITY_GATES:
        raise SystemExit(
            f"only these can be enforced: {', '.join(quality.QUALITY_GATES)}"
        )
    result = get_builtin_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
        result = spark.read.parquet(args.output)
    if args.enforce:
        result = materialize(result)
        quality.QUALITY_GATES[args.name](result)
    return result
