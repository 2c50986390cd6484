import csv
import gzip
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from stridebeat import schemas, storage
from stridebeat.functions.sql_text import identifier
from stridebeat.operators.frames import create_literal_df
from stridebeat.sinks import keyed, tables
from stridebeat.sinks.compaction import compact_table, sort_table
from stridebeat.sinks.exports import (
    append_json,
    export_quoted_csv,
    read_json_export,
    read_quoted_csv,
)
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable
from stridebeat.sinks.loads import (
    REPLACE,
    TRUNCATE_INSERT,
    load_dimension,
    load_fact,
    publish_table,
    stage_json,
)
from stridebeat.sinks.tables import TableSpec
from tests.support import (
    assert_same_rows,
    inject_task_failure,
    expect_task_failure,
    get_input_files,
    unregister_tables,
    sorted_rows,
    physical_plan,
    settings,
    write_files,
)

PAIRS = TableSpec("pairs", schemas.columns(n=schemas.INT, text=schemas.TEXT))

ENTRIES = KeyedTableSpec(
    "entries",
    schemas.columns(owner=schemas.BIGINT, item=schemas.INT, text=schemas.TEXT),
    partition_key=("owner",),
    clustering=("item",),
)


def make_pairs_df(spark, *rows):
    return create_literal_df(spark, rows, PAIRS.schema)


def make_entries_df(spark, *rows):
    return create_literal_df(spark, rows, "owner int, item int, text string, line int")


@pytest.fixture(params=["made by the library", "made by plain SQL"])
def table(request, spark, database):
    if request.param == "made by plain SQL":
        spark.sql(f"CREATE TABLE {database}.pairs (n int, text string) USING parquet")
    return tables.create_table(spark, database, PAIRS)


def test_load_dimension_appends_by_default_and_overwrites_on_truncate_insert(
    spark, table
):
    load_dimension(make_pairs_df(spark, (1, "a")), table)
    load_dimension(make_pairs_df(spark, (1, "a")).toDF("by", "position"), table)
    assert sorted_rows(spark.table(table)) == [(1, "a"), (1, "a")]
    from_target_df = spark.table(table).selectExpr("n + 1", "text").distinct()
    load_dimension(from_target_df, table, TRUNCATE_INSERT)
    assert sorted_rows(spark.table(table)) == [(2, "a")]
    load_dimension(make_pairs_df(spark), table, TRUNCATE_INSERT)
    assert sorted_rows(spark.table(table)) == []


@pytest.mark.parametrize("mode", ["append", TRUNCATE_INSERT])
def test_failed_load_preserves_existing_rows(spark, table, mode):
    load_dimension(make_pairs_df(spark, (1, "old")), table)
    with expect_task_failure():
        load_dimension(
            inject_task_failure(make_pairs_df(spark, (2, "new"))), table, mode
        )
    spark.catalog.refreshTable(table)
    assert sorted_rows(spark.table(table)) == [(1, "old")]


def test_named_batch_append_is_idempotent(spark, database):
    table = tables.create_table(spark, database, PAIRS)
    with expect_task_failure():
        tables.append_rows(
            inject_task_failure(make_pairs_df(spark, (0, "lost"))),
            table,
            batch="monday",
        )
    for n, batch in enumerate(["monday", "monday", "tuesday"]):
        tables.append_rows(make_pairs_df(spark, (n, batch)), table, batch=batch)
    assert sorted_rows(spark.table(table)) == [(0, "monday"), (2, "tuesday")]
    with pytest.raises(ValueError, match="batch name"):
        tables.append_rows(make_pairs_df(spark), table, batch="../monday")


def test_replaying_last_batch_is_noop_after_table_rewrite(spark, database):
    table = tables.create_table(spark, database, PAIRS)
    for batch in ("tuesday", "friday"):
        tables.append_rows(make_pairs_df(spark, (1, batch)), table, batch=batch)
    compact_table(spark, table)
    tables.append_rows(make_pairs_df(spark, (1, "friday")), table, batch="friday")
    assert sorted_rows(spark.table(table)) == [(1, "friday"), (1, "tuesday")]
    tables.replace_rows(spark.table(table).filter("n > 1"), table)
    tables.append_rows(make_pairs_df(spark, (1, "friday")), table, batch="friday")
    assert sorted_rows(spark.table(table)) == []


@pytest.mark.parametrize(
    "rewrite, setting", [(compact_table, 2**20), (sort_table, ["n"])]
)
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, table, rewrite, setting
):
    rows = [(n % 3 or None, "a") for n in range(5)]
    for row in rows:
        tables.append_rows(make_pairs_df(spark, row), table)
    rewrite(spark, table, setting)
    assert_same_rows(spark.table(table), rows)
    assert len(get_input_files(spark.table(table))) == 1


def test_sort_table_splits_hot_key_across_files(spark, database):
    table = tables.create_table(spark, database, PAIRS)
    tables.append_rows(spark.range(0, 8000, 1, 8).selectExpr("1", "'a'"), table)
    with settings(spark, adaptive_enabled="false", files_maxPartitionBytes="4m"):
        sort_table(spark, table, ["n"])
    assert len(get_input_files(spark.table(table))) > 4


def test_compaction_respects_target_file_size_and_skips_compact_partitions(
    spark, database
):
    spec = TableSpec("days", PAIRS.schema, partition_by="text")
    table = tables.create_table(spark, database, spec)
    rows = [(n, day) for n in range(4) for day in ("a: 1", None)] + [(9, "tidy")]
    for n in (0, 1, 2, 3, 9):
        tables.append_rows(
            make_pairs_df(spark, *[row for row in rows if row[0] == n]), table
        )
    file_sizes = {
        path: path.stat().st_size for path in get_input_files(spark.table(table))
    }
    report = compact_table(spark, table, target_bytes=3 * max(file_sizes.values()))
    assert sorted_rows(report.drop("bytes_before")) == [
        (None, 4, 2),
        ("a: 1", 4, 2),
        ("tidy", 1, 1),
    ]
    assert sum(row.bytes_before for row in report.collect()) == sum(file_sizes.values())
    assert [path.parent.name for path in file_sizes if path.exists()] == ["text=tidy"]

    tables.append_rows(make_pairs_df(spark, (5, None)), table)
    for df in (
        spark.table(table),
        spark.read.parquet(tables.Layout.of(spark, table).folder),
    ):
        assert_same_rows(df, [*rows, (5, None)])


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_path_read_matches_table_after_overwrite_and_append(
    spark, database, file_format
):
    spec = TableSpec("pairs", PAIRS.schema, file_format=file_format)
    table = tables.create_table(spark, database, spec)
    layout = tables.Layout.of(spark, table)
    for replacement in ([(1, "a"), (2, "b")], []):
        tables.replace_rows(make_pairs_df(spark, *replacement), table)
        tables.append_rows(make_pairs_df(spark, (3, "c")), table)
        for path in (layout.folder, layout.location):
            df = spark.read.load(path, file_format).select("n", "text")
            assert (
                sorted_rows(df)
                == sorted_rows(spark.table(table))
                == [*replacement, (3, "c")]
            )


@pytest.mark.parametrize("can_move", [True, False])
def test_stage_json_supports_custom_schema_and_avoids_rewrite_when_files_can_move(
    spark, database, tmp_path, monkeypatch, can_move
):
    # Synthetic records; the last line is intentionally corrupt.
    lines = '{"N": 1, "reason": "a", "tags": ["x"]}\n{}\n{"n": "one"}'
    root = write_files(tmp_path / "raw", {"a.json": lines})
    spec = TableSpec("own", schemas.columns(n=schemas.INT, reason=schemas.TEXT))
    original_move = storage.move

    def move_within_table_only(session, source, target):
        if "/own/" not in source:
            raise OSError("another file system")
        original_move(session, source, target)

    if not can_move:
        monkeypatch.setattr(storage, "move", move_within_table_only)
    table = stage_json(spark, root, database, spec)
    assert sorted_rows(spark.table(table)) == [(None, None), (1, "a")]
    reused_parsed_files = (
        "_line" in spark.read.parquet(tables.Layout.of(spark, table).location).columns
    )
    assert reused_parsed_files == can_move
    stage_json(spark, root, database, spec, ["$.N", "$.tags[0]"])
    assert sorted_rows(spark.table(table)) == [(None, None), (None, None), (1, "x")]
    assert spark.table(f"{database}.own_rejects").count() == 0


def test_failed_initial_publish_leaves_no_table(spark, database):
    with expect_task_failure():
        publish_table(
            inject_task_failure(make_pairs_df(spark, (1, "a"))), database, "new"
        )
    assert spark.catalog.listTables(database) == []


def test_create_database_rejects_local_warehouse_dir_on_cluster():
    statements = []

    def make_fake_cluster_session(warehouse_dir):
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir},
            sparkContext=SimpleNamespace(master="yarn"),
            catalog=SimpleNamespace(databaseExists=lambda name: name == "`known`"),
            sql=statements.append,
        )

    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        tables.create_database(
            make_fake_cluster_session("file:/home/job/spark-warehouse"), "new"
        )
    tables.create_database(
        make_fake_cluster_session("file:/home/job/spark-warehouse"), "known"
    )
    tables.create_database(make_fake_cluster_session("hdfs:///warehouse"), "new")
    assert len(statements) == 2


def test_loads_reject_invalid_modes_and_column_lists(spark, database):
    table = tables.create_table(spark, database, PAIRS)
    with pytest.raises(ValueError, match="upsert"):
        load_dimension(make_pairs_df(spark), table, "upsert")
    with pytest.raises(ValueError, match="no column typo"):
        load_fact(make_pairs_df(spark), table, ["n", "typo"])
    with pytest.raises(ValueError, match="cannot fill"):
        load_fact(make_pairs_df(spark), table, ["n"])


def test_load_fact_skips_existing_keys_across_years_and_keeps_in_batch_duplicates(
    spark, database
):
    schema = schemas.columns(at=schemas.TIMESTAMP, who=schemas.TEXT, note=schemas.TEXT)
    table = tables.create_table(spark, database, TableSpec("facts", schema))
    days = ["1970-01-21", "2024-12-31", "2024-12-31", "2025-01-01", None]

    def load_batch(*rows):
        batch = create_literal_df(spark, rows, "who string, at string")
        batch = batch.selectExpr("who", "cast(at AS timestamp_ntz)")
        load_fact(
            batch,
            table,
            ["who", "at"],
            skip_existing_on=["at", "who"],
            time_column="at",
        )

    load_batch(*[(None, day) for day in days])
    load_batch(*[(None, day) for day in days], ("b", "2024-12-31"), ("b", "2024-12-31"))
    load_batch()
    assert_same_rows(
        spark.table(table).selectExpr("left(at, 10)", "who", "note"),
        [(day, None, None) for day in days] + [("2024-12-31", "b", None)] * 2,
    )


def test_table_missing_from_catalog_can_be_recovered_or_reset(spark, database):
    table = tables.create_table(spark, database, PAIRS)
    tables.append_rows(make_pairs_df(spark, (1, "a")), table)
    unregister_tables(spark, database)
    assert spark.table(tables.create_table(spark, database, PAIRS)).count() == 1
    unregister_tables(spark, database)
    tables.reset_tables(spark, database, [PAIRS])
    assert spark.table(table).count() == 0


@pytest.mark.parametrize("partition_by", [None, "text"])
def test_dropped_table_is_recreated_empty(spark, database, partition_by):
    spec = TableSpec("pairs", PAIRS.schema, partition_by=partition_by)
    tables.append_rows(
        make_pairs_df(spark, (1, "a")), tables.create_table(spark, database, spec)
    )
    tables.drop_tables(spark, database, ["pairs", "never_there"])
    with pytest.raises(AnalysisException):
        tables.drop_tables(spark, database, ["pairs"], if_exists=False)
    assert spark.table(tables.create_table(spark, database, spec)).count() == 0


def test_use_database_sets_current_database(spark, database):
    session = spark.newSession()
    tables.use_database(session, database)
    assert session.catalog.currentDatabase() == database


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrites_ignore_session_partition_overwrite_mode(spark, database, mode):
    spec = TableSpec("parts", PAIRS.schema, partition_by="text")
    table = tables.create_table(spark, database, spec)
    with settings(spark, sources_partitionOverwriteMode=mode):
        tables.replace_partitions(
            make_pairs_df(spark, (1, "a"), (2, "b"), (3, "c")), table
        )
        tables.replace_partitions(
            make_pairs_df(spark, (4, "a"), (5, "d")), table, expected=["a", "b", "e"]
        )
        assert sorted_rows(spark.table(table)) == [(3, "c"), (4, "a"), (5, "d")]
        tables.replace_rows(make_pairs_df(spark, (6, "a")), table)
        assert sorted_rows(spark.table(table)) == [(6, "a")]


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_schema_evolution_adds_columns_without_rewriting_files(
    spark, database, file_format
):
    table = publish_table(
        make_pairs_df(spark, (1, "a")), database, "wide", file_format=file_format
    )
    contents_before = {
        path: path.read_bytes() for path in get_input_files(spark.table(table))
    }
    publish_table(
        create_literal_df(spark, [(0.5, 2)], "x double, N int"), database, "wide"
    )
    assert spark.table(table).columns == ["n", "text", "x"]
    assert sorted_rows(spark.table(table)) == [(1, "a", None), (2, None, 0.5)]
    assert all(
        path.read_bytes() == content for path, content in contents_before.items()
    )
    publish_table(make_pairs_df(spark, (3, "c")), database, "wide", REPLACE)
    assert sorted_rows(spark.table(table)) == [(3, "c", None)]


def test_json_export_supports_mixed_uncompressed_and_gzip_files(spark, tmp_path):
    old_rows = [(1, " A "), (1, " A "), (1, "")]
    new_rows = [(1, "b"), (None, None)]
    append_json(make_pairs_df(spark, *old_rows), str(tmp_path), "gzip", ["n"])
    append_json(make_pairs_df(spark, *new_rows), str(tmp_path), partition_by=["n"])
    (gzip_file,) = (tmp_path / "n=1").glob("*.json.gz")
    assert len(gzip.decompress(gzip_file.read_bytes()).splitlines()) == 3
    assert_same_rows(
        read_json_export(spark, str(tmp_path), PAIRS.schema), old_rows + new_rows
    )


def test_quoted_csv_round_trips_with_spark_and_python_readers(spark, database):
    values = ["", " ", ' "a", b ', '""', "\\", '\\"', "#"]
    values += ["é\U0001f3b5", "a\rb", "\ufeff\uffff", "A"]
    rows = [(first, second) for first in values for second in [*values, "myB"]]
    df = create_literal_df(spark, rows, "A string, myB string")
    for _ in range(2):
        table = export_quoted_csv(df, database, "out")
    assert_same_rows(read_quoted_csv(spark, table), rows)
    python_rows = []
    for path in get_input_files(spark.table(table)):
        header, *lines, last = path.read_bytes().decode().split("\n")
        assert (header, last) == ('"A","myB"', "")
        assert all(line[0] == line[-1] == '"' and '","' in line for line in lines)
        python_rows += csv.reader(lines)
    assert_same_rows(python_rows, rows)


def test_upsert_is_last_write_wins_and_idempotent(spark, database):
    table = KeyedTable(spark, database, ENTRIES)
    table.upsert(
        make_entries_df(spark, (1, 1, "z", 1), (1, 1, "a", 2), (2, 1, "b", 9)), ["line"]
    )
    assert sorted_rows(table.read()) == [(1, 1, "a"), (2, 1, "b")]
    updates_df = make_entries_df(spark, (2, 1, None, 1), (None, 1, "c", 1))
    assert sorted_rows(table.preview(updates_df)) == [
        (None, 1, "inserted"),
        (2, 1, "replaced"),
    ]
    for batch in (updates_df, updates_df, make_entries_df(spark)):
        table.upsert(batch, ["line"])
        assert sorted_rows(table.read()) == [(None, 1, "c"), (1, 1, "a"), (2, 1, None)]
    with expect_task_failure():
        table.upsert(
            inject_task_failure(make_entries_df(spark, (1, 1, "lost", 1))), ["line"]
        )
    assert table.read().count() == 3


def test_single_key_lookups_and_upserts_prune_to_one_bucket(spark, database):
    table = KeyedTable(spark, database, ENTRIES, buckets=5)
    table.upsert(
        make_entries_df(
            spark, *[(o, item, "a", 0) for o in range(40) for item in (10, 2, 1)]
        )
    )
    result = table.lookup(owner=7)
    assert [row.item for row in result.collect()] == [1, 2, 10]
    assert "PartitionFilters: [isnotnull(bucket_of_5" in physical_plan(result)
    assert sorted_rows(table.lookup(owner=7, item=2)) == [(7, 2, "a")]
    assert table.lookup(owner=99).collect() == []
    with pytest.raises(ValueError, match="owner"):
        table.lookup(item=2)

    files_before = get_input_files(table.read())
    table.upsert(make_entries_df(spark, (7, 3, "b", 0)))
    table.compact()
    assert (
        len({path.parent for path in files_before ^ get_input_files(table.read())}) == 1
    )


def test_small_upsert_across_all_buckets_does_not_rewrite_base_files(
    spark, database, monkeypatch
):
    def make_batch(step, label):
        keys = spark.range(0, 100_000, step).selectExpr("id AS owner", "1 AS item")
        return keys.selectExpr("*", f"concat('{label}', md5(string(owner))) AS text")

    def count_bytes(files):
        return sum(path.stat().st_size for path in files)

    def count_by_label(df):
        return sorted_rows(
            df.selectExpr("left(text, 1) AS label").groupBy("label").count()
        )

    monkeypatch.setattr(keyed, "LOADS_PER_MERGE", 3)
    table = KeyedTable(spark, database, ENTRIES)
    table.upsert(make_batch(1, "z"))
    base_files = get_input_files(table.read())
    table.upsert(make_batch(100, "y"))
    assert base_files < get_input_files(table.read())
    assert count_bytes(get_input_files(table.read()) - base_files) < 0.02 * count_bytes(
        base_files
    )
    assert "PartitionFilters: [isnotnull(bucket_of_8" in physical_plan(
        table.lookup(owner=300)
    )
    assert count_by_label(table.lookup(owner=300)) == [("y", 1)]

    for step, label in ((200, "x"), (400, "w"), (800, "v")):
        table.upsert(make_batch(step, label))
    assert len(get_input_files(table.read()) - base_files) == 2
    expected = [("v", 125), ("w", 125), ("x", 250), ("y", 500), ("z", 99_000)]
    assert count_by_label(spark.table(table.name)) == expected
    table.upsert(make_batch(2, "u"))
    assert not base_files & get_input_files(table.read())
    assert count_by_label(table.read()) == [("u", 50_000), ("z", 50_000)]


def test_hot_partition_is_written_by_multiple_tasks(spark, database):
    table = KeyedTable(spark, database, ENTRIES)
    with settings(spark, adaptive_enabled="false"):
        table.upsert(
            spark.range(4000).selectExpr("1 AS owner", "int(id) AS item", "'a' AS text")
        )
    assert len(get_input_files(table.read())) == 8


def test_bucket_count_persists_in_storage_until_table_is_dropped(spark, database):
    KeyedTable(spark, database, ENTRIES, buckets=3).upsert(
        make_entries_df(spark, (7, 1, "a", 0))
    )
    unregister_tables(spark, database)
    reopened = KeyedTable(spark, database, ENTRIES, buckets=64)
    assert (reopened.buckets, sorted_rows(reopened.lookup(owner=7))) == (
        3,
        [(7, 1, "a")],
    )
    reopened.drop()
    assert not spark.catalog.tableExists(identifier(database, ENTRIES.name))
    recreated = KeyedTable(spark, database, ENTRIES, buckets=64)
    assert (recreated.buckets, recreated.read().count()) == (64, 0)
