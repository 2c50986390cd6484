"""Tests for the raw file readers. All records are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import re
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.types import BooleanType

from stridebeat import schemas
from stridebeat.operators.frames import create_literal_df
from stridebeat.sinks.tables import drop_tables
from stridebeat.sources import files as raw_files
from stridebeat.sources.csv_records import parse_csv_lines, read_csv, text_schema
from stridebeat.sources.external import register_json_table
from stridebeat.sources.files import FileSet, MalformedRecordError, Records, run_context
from stridebeat.sources.inference import infer_json_fields, read_json_inferred
from stridebeat.sources.json_records import parse_json_lines, read_json, read_paths_file
from tests.support import sorted_rows, physical_plan, settings, write_files

SCHEMA = schemas.columns(name=schemas.TEXT, n=schemas.INT, x=schemas.DOUBLE)
INT_SCHEMA = schemas.columns(n=schemas.INT)

few_large_examples = hypothesis_settings(max_examples=8, deadline=None, database=None)
finite_floats = st.floats(allow_nan=False, allow_infinity=False)


def make_numbered_lines(spark, lines):
    return create_literal_df(
        spark, [("f", n, line) for n, line in enumerate(lines)], schemas.RAW_LINE
    )


def collect_parse_results(parsed_df):
    """Return each line's result: the record, the invalid column, 'syntax', or None if blank."""
    return [
        tuple(row.record) if row.is_accepted else row.column_name or row.reason
        for row in sorted(parsed_df.collect(), key=lambda row: row.line_no)
    ]


def test_json_values_must_match_column_types(spark):
    cases = {
        '{"name": "a", "n": 1, "x": 2}': ("a", 1, 2.0),
        ' {"X": 1e2, "NAME": 12, "extra": {"n": "no"}}\t': ("12", None, 100.0),
        '{"name": "", "n": null}': ("", None, None),
        '{"name": "null"}': ("null", None, None),
        r'{"\u006eame": "\u00e9\n\"\\", "n": -2147483648}': ('é\n"\\', -(2**31), None),
        '{"name": %s}' % ("9" * 50): ("9" * 50, None, None),
        "{}": (None, None, None),
        '{"name": 1.0}': "name",
        '{"name": true}': "name",
        '{"name": []}': "name",
        '{"n": "1"}': "n",
        '{"n": ""}': "n",
        '{"n": 1.0}': "n",
        '{"n": 1e1}': "n",
        '{"n": 2147483648}': "n",
        '{"x": "NaN"}': "x",
        '{"x": false, "n": {}}': "n",
        "": None,
        " \t": None,
    }
    assert collect_parse_results(
        parse_json_lines(make_numbered_lines(spark, cases), SCHEMA)
    ) == list(cases.values())


@pytest.mark.parametrize(
    "paths", [None, ["$.name", "$.n", "$.x"], ["$.N", "$.n", "$.x"]]
)
def test_json_record_must_be_single_valid_object(spark, paths):
    lines = [
        '{"n": 1',
        '{"n": 1} x',
        '{"n": 1}{"n": 2}',
        '{"n": 1},{"end": ""}',
        '{"n": 1},{"end":""}]}',
        '{}],"pair":[{"n": 1}',
        '[{"n": 1}]',
        "{'n': 1}",
        "{n: 1}",
        '{"n": 01}',
        '{"n": 1,}',
        '{"x": NaN}',
        '{"n": 1 /* note */}',
        '{"name": "a\tb"}',
        r'{"other": "\q", "n": 1}',
        '{"other": [1,, 2], "n": 1}',
        "null",
        "7",
    ]
    parsed_df = parse_json_lines(make_numbered_lines(spark, lines), SCHEMA, paths)
    assert collect_parse_results(parsed_df) == ["syntax"] * len(lines)


@pytest.mark.parametrize("paths", [None, ["$.name", "$.n", "$.x"]])
def test_json_parser_matches_stdlib_on_mutated_records(spark, paths):
    record = r'{"name":"a\"\\:","e":[{"k":":"},null],"n":-10,"x":1.5}'
    lines = [
        record[:pos] + inserted + record[pos + n_removed :]
        for pos in range(len(record) + 1)
        for n_removed in (0, 1, len(record))
        for inserted in ["", *'"\\{}[],: 0s']
    ]

    def parse_with_stdlib(line):
        try:
            decoded = json.loads(line)
        except ValueError:
            return "syntax" if line.strip() else None
        if not isinstance(decoded, dict):
            return "syntax"
        values = []
        for name, allowed_types in (
            ("name", (str, int)),
            ("n", (int,)),
            ("x", (float, int)),
        ):
            value = decoded.get(name)
            if value is not None and type(value) not in allowed_types:
                return name
            values.append(None if value is None else allowed_types[0](value))
        return tuple(values)

    parsed_df = parse_json_lines(make_numbered_lines(spark, lines), SCHEMA, paths)
    assert collect_parse_results(parsed_df) == list(map(parse_with_stdlib, lines))


@few_large_examples
@given(st.lists(st.tuples(st.text(), finite_floats), min_size=30))
def test_json_values_round_trip(spark, values):
    lines = [
        json.dumps({"name": name, "x": x}, ensure_ascii=bool(index % 2))
        for index, (name, x) in enumerate(values)
    ]
    parsed_df = parse_json_lines(make_numbered_lines(spark, lines), SCHEMA)
    assert collect_parse_results(parsed_df) == [(name, None, x) for name, x in values]


def test_jsonpaths_map_to_columns_by_position_and_match_exactly(spark):
    schema = schemas.merge_schemas(SCHEMA, schemas.columns(flag=BooleanType()))
    paths = ["$['full name']", "$.a.b[1]", "$['a']['Size']", "$.ok"]
    lines = [
        '{"full name": "z", "a": {"b": [1, 2], "Size": 0.5}, "ok": true}',
        '{"FULL NAME": "z", "a": {"b": [1, null], "size": 0.5}}',
        '{"a": "{\\"Size\\": 1}"}',
        '{"a": {"b": [1, "2"]}}',
    ]
    assert collect_parse_results(
        parse_json_lines(make_numbered_lines(spark, lines), schema, paths)
    ) == [
        ("z", 2, 0.5, True),
        (None, None, None, None),
        (None, None, None, None),
        "n",
    ]


@pytest.mark.parametrize(
    "keys", [("a", "A", "b"), ("end", "`a.b`", "c\\d"), ("a", "a", "a")]
)
def test_jsonpaths_support_arbitrary_keys(spark, keys):
    record = {key: index for index, key in enumerate(keys)}
    paths = [f"$['{key}']" for key in keys]
    name, n, x = (record[key] for key in keys)
    parsed_df = parse_json_lines(
        make_numbered_lines(spark, [json.dumps(record)]), SCHEMA, paths
    )
    assert collect_parse_results(parsed_df) == [(str(name), n, x)]


@pytest.mark.parametrize(
    "paths", [[], ["n"], ["$"], ["$[0]"], ["$.a[*]"], ["$.a", "$.b"]]
)
def test_invalid_jsonpaths_raise(spark, paths):
    with pytest.raises(ValueError, match="path"):
        parse_json_lines(make_numbered_lines(spark, []), INT_SCHEMA, paths)


def test_read_paths_file(spark, tmp_path):
    write_files(tmp_path, {"good.json": '{\n"jsonpaths": ["$.a"]\n}', "bad.json": "[]"})
    assert read_paths_file(spark, str(tmp_path / "good.json")) == ["$.a"]
    with pytest.raises(ValueError, match="jsonpaths"):
        read_paths_file(spark, str(tmp_path / "bad.json"))


def test_long_escaped_values_are_not_truncated(spark):
    text = 'a"\\,' * 100_000
    json_line = json.dumps({"name": text})
    csv_line = '"' + text.replace('"', '""') + '",,'
    for parse, line in ((parse_json_lines, json_line), (parse_csv_lines, csv_line)):
        parsed_df = parse(make_numbered_lines(spark, [line, line[:-3]]), SCHEMA)
        assert collect_parse_results(parsed_df) == [(text, None, None), "syntax"]


def test_downstream_filters_do_not_reparse_records(spark):
    lines_df = spark.range(3).selectExpr(
        "'f' AS file_path", "id AS line_no", "string(id) AS line"
    )
    for parse, sql_function in (
        (parse_json_lines, "from_json"),
        (parse_csv_lines, "extract_all"),
    ):
        filtered_df = Records.of(parse(lines_df, SCHEMA)).accepted.filter(
            "n > 0 AND name <> ''"
        )
        assert physical_plan(filtered_df).count(sql_function) == 1


def test_event_parsing_codegen_stays_under_jit_method_size_limit(spark, capsys):
    lines_df = spark.range(3).selectExpr("string(id) AS line")
    parse_csv_lines(lines_df, schemas.CSV_EVENT, scientific=["ts"]).explain("codegen")
    parse_json_lines(lines_df, schemas.EVENT).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_csv_requires_valid_quoting_and_field_counts(spark):
    cases = {
        '" a,""b"" \\",1,2e1': (' a,"b" \\', 1, 20.0),
        '#a\\,"",': ("#a\\", None, None),
        ",,": (None, None, None),
        "a,1": "syntax",
        "a,1,2,": "syntax",
        'a"b,1,2': "syntax",
        '"a"b,1,2': "syntax",
        '"a,1,2': "syntax",
        "a, 1,2": "n",
        "a,1,3:20": "x",
        "  ": None,
    }
    assert collect_parse_results(
        parse_csv_lines(make_numbered_lines(spark, cases), SCHEMA)
    ) == list(cases.values())


@few_large_examples
@given(st.lists(st.tuples(*[st.text(' ,"\\#aé\t\r\x00\ufeff\uffff')] * 3), min_size=40))
def test_csv_fields_round_trip(spark, records):
    def to_csv(record, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines = [
        to_csv(r, quoting)
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        for r in records
    ]
    parsed_df = parse_csv_lines(
        make_numbered_lines(spark, lines), text_schema("abc"), keep_empty=True
    )
    assert collect_parse_results(parsed_df) == records * 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_line_numbers_are_correct_across_splits_and_compression(
    spark, tmp_path, broadcast_limit
):
    def make_text(n_lines, line_ending):
        lines = [
            {0: "", 1: "junk"}.get(n % 50, f'{{"n": {n}}}')
            for n in range(1, n_lines + 1)
        ]
        return line_ending.join(lines)

    line_counts = {"a/big.json": 2000, "a/b c+%/crlf.json": 700, "packed.json.gz": 300}
    files = {
        name: make_text(n, "\r\n" if "crlf" in name else "\n")
        for name, n in line_counts.items()
    }
    with settings(
        spark, files_maxPartitionBytes="2k", autoBroadcastJoinThreshold=broadcast_limit
    ):
        records = read_json(
            spark, write_files(tmp_path / "[x]", files), INT_SCHEMA, line_numbers=True
        )
        accepted = sorted_rows(records.accepted)
        rejected = sorted_rows(records.rejected)
    line_keys = sorted(
        (name, n) for name, count in line_counts.items() for n in range(1, count + 1)
    )
    assert accepted == [(name, n, n) for name, n in line_keys if n % 50 > 1]
    assert rejected == [
        (name, n, "syntax", None, "junk") for name, n in line_keys if n % 50 == 1
    ]


def test_csv_treats_only_first_line_as_header(spark, tmp_path):
    files = {"a.csv": "\ufeffh,h\r\nh,h\r\n\r\n1,\r\n", "sub/b.csv": "h,h"}
    files |= {"c.csv": "\n2,2", "d.csv": ""}
    records = read_csv(spark, write_files(tmp_path, files), text_schema("ab"))
    assert sorted_rows(records.accepted) == [
        ("a.csv", 2, "h", "h"),
        ("a.csv", 4, "1", None),
        ("c.csv", 2, "2", "2"),
    ]
    records.require_clean()


def test_whole_file_mode_reads_one_multiline_record_per_file(spark, tmp_path):
    files = {
        "a.json": '{\n "N": 1\n}\n',
        "b/two.json": '{"n": 1}\n{"n": 2}',
        "c.json": "\n",
    }
    records = read_json(
        spark, write_files(tmp_path, files), INT_SCHEMA, whole_files=True
    )
    assert sorted_rows(records.rows) == [(1,)]
    with pytest.raises(MalformedRecordError, match="b/two.json, line 1: syntax"):
        records.require_clean()


@pytest.mark.parametrize(
    "prefix, expected",
    [
        ("s/A/", [1, 2]),
        ("s/A", [1, 2, 3, 4]),
        ("s/A/TR", [1]),
        ("s/A*", [4]),
        ("s/A*.json/", []),
        ("s/nothing/", []),
        (("s/A/TR", "s/a/", "s/A/", "s/nothing/"), [1, 2, 5]),
    ],
)
def test_prefix_is_literal_and_matches_partial_names(spark, tmp_path, prefix, expected):
    names = [
        "s/A/TR1.json",
        "s/A/deep/TR2.json",
        "s/AB/TR3.json",
        "s/A*.json",
        "s/a/TR5.json",
    ]
    root = write_files(
        tmp_path, {name: f'{{"n": {n}}}' for n, name in enumerate(names, start=1)}
    )
    records = read_json(spark, FileSet(root, prefix), INT_SCHEMA)
    assert sorted_rows(records.accepted) == sorted((names[n - 1], n) for n in expected)


def test_missing_root_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_json(spark, str(tmp_path / "typo"), INT_SCHEMA)


def test_prefix_templates_are_rendered_in_utc():
    run_time = datetime(2025, 1, 31, 22, tzinfo=timezone(timedelta(hours=-5)))
    template = FileSet("root", "{year}/{month}/{date}-{hour}-{run_time.day}")
    assert template.for_runs(run_context(run_time)).prefix == (
        "2025/02/2025-02-01-03-1",
    )


def test_schema_inference_ignores_key_case_and_widens_types(spark, tmp_path):
    files = {
        "a.json": '{"Id": 1, "size": 1, "mixed": 1, "none": null, "tags": ["s"]}\njunk\n[1]',
        "b/c.json": '{"ID": 2, "size": 2.5, "mixed": "1", "ok": true, "at": {"k": "v"}}',
    }
    root = write_files(tmp_path, files)
    assert sorted_rows(infer_json_fields(spark, root)) == [
        ("at", "struct", 1),
        ("id", "bigint", 2),
        ("mixed", "string", 2),
        ("none", "string", 0),
        ("ok", "boolean", 1),
        ("size", "double", 2),
        ("tags", "array", 1),
    ]
    df = read_json_inferred(spark, root)
    values_df = df.selectExpr(
        "id", "mixed", "ok", "size", "to_json(at)", "to_json(tags)"
    )
    assert sorted_rows(values_df) == [
        (1, "1", None, 1.0, None, '["s"]'),
        (2, "1", True, 2.5, '{"k":"v"}', None),
    ]


def test_external_table_picks_up_new_files_and_keeps_them_on_drop(
    spark, database, tmp_path
):
    folder = tmp_path / "it's landed"
    write_files(folder, {"11/a.json": '{"NAME": "a", "N": 1}\n\n{"n": "bad"}'})
    table = register_json_table(spark, database, "landed", str(folder), SCHEMA)
    assert spark.table(table).dtypes == [
        ("name", "string"),
        ("n", "int"),
        ("x", "double"),
    ]
    assert sorted_rows(spark.table(table)) == [("a", 1, None)]

    write_files(folder, {"12/b.json": '{"x": 2}'})
    register_json_table(spark, database, "landed", str(folder), SCHEMA)
    assert spark.table(table).count() == 2

    drop_tables(spark, database, ["landed"])
    assert spark.catalog.listTables(database) == []
    assert len(list(folder.rglob("*.json"))) == 2


def test_registering_missing_folder_raises_without_creating_it(
    spark, database, tmp_path
):
    with pytest.raises(FileNotFoundError):
        register_json_table(spark, database, "landed", str(tmp_path / "typo"), SCHEMA)
    assert not (tmp_path / "typo").exists()


def test_large_directory_tree_is_listed_and_read_in_batches(
    spark, tmp_path, monkeypatch
):
    paths = [f"{a}/[{b}]/{n}.json" for a in "AB" for b in "XYZ" for n in range(3)] + [
        "top.json"
    ]
    root = write_files(
        tmp_path, {path: '{"n": 1}' for path in [*paths, "_hidden/a.json"]}
    )
    assert [len(batch) for batch in FileSet(root).parts(spark, 7)] == [2, 2, 3]
    assert len(list(FileSet(root).parts(spark, 100))) == 1
    monkeypatch.setattr(raw_files, "FILES_PER_SCAN", 7)
    records = read_json(spark, root, SCHEMA, whole_files=True)
    assert sorted_rows(records.accepted.select("file_path")) == [
        (path,) for path in sorted(paths)
    ]
