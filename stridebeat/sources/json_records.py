"""Strict, typed reader for JSON records.

Spark's built-in JSON reader is lenient in ways that hide malformed input: it ignores text after
the closing brace, coerces any value to a string, and reads keys with different casing as null.
This reader accepts a record only if it is exactly one JSON object whose values match the schema:

- a string column accepts a string, or an integer converted to a string;
- an integer column accepts an in-range number with no fraction or exponent;
- a floating-point column accepts any number, and a boolean column accepts a boolean;
- nulls and missing keys become null, and extra keys are ignored.

The parsing steps are written in SQL so that views can reuse them.
"""

import json
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stridebeat import storage
from stridebeat.functions import json_text
from stridebeat.functions.json_text import STRING_TAG
from stridebeat.functions.sql_text import quote_literal
from stridebeat.sources.files import (
    FileSet,
    Records,
    scan_lines,
    scan_whole_files,
    materialize_file_scans,
    materialize_line_scan,
)

_IS_BLANK = r"line RLIKE r'(?U)^\s*+\z'"

# One step of a JSON path: ['key'], .key or [index].
_PATH_STEP = re.compile(r"\['([^']+)'\]|\.(\w+)|(\[\d+\])")


def parse_json_lines(
    lines: DataFrame, schema: StructType, paths: Sequence[str] | None = None
) -> DataFrame:
    """Parse and validate the `line` column, replacing it with the result columns.

    With `paths`, the n-th JSON path populates the n-th column and keys are case-sensitive.
    Otherwise, columns match top-level keys by name, ignoring case. An accepted line has
    `is_accepted` and a typed `record`; a rejected one has `reason`, `column_name` and `raw`.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    steps = _build_parse_steps(schema, paths, passthrough_cols)
    return reduce(lambda df, step: df.selectExpr(*step), steps, lines)


def parse_json_permissive(
    lines: DataFrame, schema: StructType, paths: Sequence[str] | None = None
) -> DataFrame:
    """Replace the `line` column with a parsed `record`, setting values of the wrong type to null.

    `n_nulled` counts those values. Both are null unless the line is exactly one JSON object.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    n_mismatches = " + ".join(
        f"int({_type_mismatch_sql(n)})" for n in range(len(schema))
    )
    results = {"record": _record_struct_sql(schema), "n_nulled": n_mismatches}
    result_exprs = [
        f"IF(_members IS NULL, NULL, {value}) AS {name}"
        for name, value in results.items()
    ]
    steps = [*_build_cast_steps(schema, paths), [*passthrough_cols, *result_exprs]]
    return reduce(lambda df, step: df.selectExpr(*step), steps, lines)


def accepted_records_sql(lines_query: str, schema: StructType) -> str:
    """Build a query that parses `line` from `lines_query` and selects typed, accepted records."""
    parsed_sql = reduce(
        lambda subquery, step: f"SELECT {', '.join(step)} FROM ({subquery})",
        _build_parse_steps(schema, None, []),
        lines_query,
    )
    return f"SELECT record.* FROM ({parsed_sql}) WHERE is_accepted"


def read_json(
    spark: SparkSession,
    source: FileSet | str,
    schema: StructType,
    paths: Sequence[str] | None = None,
    whole_files: bool = False,
    line_numbers: bool = False,
) -> Records:
    """Read JSON files with one record per line, or one per file if `whole_files` is set."""
    files = FileSet.of(source)
    if whole_files:
        scans = scan_whole_files(spark, files)
        return materialize_file_scans(
            (parse_json_lines(scan, schema, paths) for scan in scans), files.root
        )
    parsed_df = parse_json_lines(scan_lines(spark, files), schema, paths)
    return materialize_line_scan(parsed_df, files.root, line_numbers)


def top_level_paths(schema: StructType, source_names: Mapping[str, str]) -> list[str]:
    """Build a `$['key']` path per column; `source_names` maps columns to differently named keys."""
    return [f"$['{source_names.get(name, name)}']" for name in schema.names]


def read_paths_file(spark: SparkSession, path: str) -> list[str]:
    """Read the paths from a JSONPaths file of the form `{"jsonpaths": ["$['artist']", ...]}`."""
    document = json.loads(storage.read_text(spark, path))
    paths = document.get("jsonpaths") if isinstance(document, dict) else None
    if not isinstance(paths, list):
        raise ValueError(f"{path} has no 'jsonpaths' list")
    return paths


def _build_cast_steps(
    schema: StructType, paths: Sequence[str] | None
) -> list[list[str]]:
    """Build the projections that add `_members` and each column's raw and typed values."""
    if paths is None:
        keys = []
        lookup_keys = ", ".join(
            quote_literal(STRING_TAG + name.lower()) for name in schema.names
        )
        member_expr = "get(map_values(_members), int(array_position(_keys, key)) - 1)"
        lookup_steps = [
            [
                "*",
                "explode(array(transform(map_keys(_members), key -> lower(key)))) AS _keys",
            ],
            ["*", f"transform(array({lookup_keys}), key -> {member_expr}) AS _values"],
        ]
        value_exprs = [f"_values[{n}]" for n in range(len(schema))]
    elif len(paths) == len(schema):
        split_paths = [_split_path(path) for path in paths]
        keys = sorted({key for key, _ in split_paths})
        lookup_steps = []
        value_exprs = [_extract_value_sql(key, subpath) for key, subpath in split_paths]
    else:
        raise ValueError(f"{len(paths)} JSON paths cannot fill {len(schema)} columns")

    fields = list(enumerate(schema))
    return [
        ["*", f"{json_text.parse_object_sql('line', keys)} AS _members"],
        *lookup_steps,
        ["*", *[f"{value_exprs[n]} AS _found{n}" for n, _ in fields]],
        [
            "*",
            *[
                f"{json_text.cast_value_sql(f'_found{n}', f.dataType)} AS _typed{n}"
                for n, f in fields
            ],
        ],
    ]


def _type_mismatch_sql(position: int) -> str:
    return f"_typed{position} IS NULL AND _found{position} IS NOT NULL"


def _record_struct_sql(schema: StructType) -> str:
    fields = ", ".join(
        f"{quote_literal(name)}, _typed{n}" for n, name in enumerate(schema.names)
    )
    return f"named_struct({fields})"


def _build_parse_steps(
    schema: StructType, paths: Sequence[str] | None, passthrough_cols: list[str]
) -> list[list[str]]:
    """Build the sequence of projections that turns `line` into the parse result columns."""
    mismatch_cases = " ".join(
        f"WHEN {_type_mismatch_sql(n)} THEN {quote_literal(name)}"
        for n, name in enumerate(schema.names)
    )
    reason_expr = (
        "CASE WHEN _misfit IS NOT NULL THEN 'type'"
        f" WHEN _members IS NULL AND NOT {_IS_BLANK} THEN 'syntax' END"
    )
    # The generator blocks predicate pushdown, which would reparse the line for each filter.
    result_expr = (
        "inline(array(named_struct("
        f"'is_accepted', _is_accepted, 'record', IF(_is_accepted, {_record_struct_sql(schema)}, NULL),"
        " 'reason', _reason, 'column_name', _misfit, 'raw', IF(_reason IS NULL, NULL, line))))"
    )
    return [
        *_build_cast_steps(schema, paths),
        ["*", f"CASE {mismatch_cases} END AS _misfit"],
        [
            "*",
            f"{reason_expr} AS _reason",
            "_members IS NOT NULL AND _misfit IS NULL AS _is_accepted",
        ],
        [*passthrough_cols, result_expr],
    ]


def _split_path(path: str) -> tuple[str, str]:
    """Split a JSON path into its top-level key and the remaining subpath with tagged keys."""
    steps = _PATH_STEP.findall(path)
    if _PATH_STEP.sub("", path) != "$" or not steps or steps[0][2]:
        raise ValueError(f"not a path into a JSON object: {path}")
    (quoted_key, dotted_key, _), *nested_steps = steps
    subpath = "".join(
        index or f"['{STRING_TAG}{key or name}']" for key, name, index in nested_steps
    )
    return quoted_key or dotted_key, subpath


def _extract_value_sql(key: str, subpath: str) -> str:
    member_expr = f"_members[{quote_literal(STRING_TAG + key)}]"
    return (
        f"nullif(get_json_object({member_expr}, {quote_literal('$' + subpath)}), 'null')"
        if subpath
        else member_expr
    )
