"""Test the generic operators against plain joins and brute-force Python implementations."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, spark_partition_id

from stridebeat.operators import cooccurrence
from stridebeat.operators.clustering import with_cluster
from stridebeat.operators.cooccurrence import Meetings, top_k_cooccurrences
from stridebeat.operators.custom import filter_rows, python_rule, run_sql
from stridebeat.operators.frames import create_literal_df
from stridebeat.operators.graphs import connected_components, page_rank
from stridebeat.operators.joins import (
    broadcast_if_small,
    spread_join,
    null_safe_anti_join,
)
from stridebeat.operators.ranking import latest_by_key, top_k, with_identity
from stridebeat.operators.timelines import join_nearest, sessionize, collapse_to_periods
from stridebeat.scratch import materialize
from tests.support import assert_same_rows, sorted_rows, physical_plan, settings


def make_keyed_rows(spark, n_rows, key_expr, value_col):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        f"{key_expr} AS key", f"id % 7 AS {value_col}"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_plain_join_with_hot_keys_on_both_sides(
    spark, no_broadcast, how
):
    left = make_keyed_rows(
        spark, 15_000, "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END", "a"
    )
    right = make_keyed_rows(spark, 16_000, "IF(id >= 12000, 2, nullif(id, 5))", "b")
    joined = spread_join(left, right, ["key"], how)
    assert "_left_share" in physical_plan(joined)
    assert ("_right_share" in physical_plan(joined)) == (how in ("inner", "left"))
    assert joined.columns == left.join(right, "key", how).columns
    assert_same_rows(joined, left.join(right, "key", how))


def test_spread_join_distributes_duplicate_rows_across_partitions(spark, no_broadcast):
    left = spark.range(0, 40_000, 1, 16).selectExpr("IF(id % 10 = 0, id, 1) AS key")
    with settings(spark, adaptive_enabled="false"):
        joined = spread_join(left, make_keyed_rows(spark, 40_000, "id", "b"), ["key"])
        row_counts = [
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(row_counts) == 40_000
    assert max(row_counts) < 40_000 / 3


def count_rows_per_task(spark, left, right, **options):
    with settings(spark, adaptive_enabled="false", shuffle_partitions="32"):
        joined = spread_join(left, right, ["key"], **options)
        return sorted(
            row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
        )


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_spread_join_salts_key_skewed_by_many_to_many_fan_out(
    spark, no_broadcast, value
):
    left, right = (
        spark.range(0, 500_000, 1, 8).selectExpr(
            "IF(id < 5000, 0, id) key", f"{value} {name}"
        )
        for name in "ab"
    )
    row_counts = count_rows_per_task(spark, left, right)
    assert sum(row_counts) == 5000**2 + 495_000
    assert row_counts[-1] <= 4 * row_counts[len(row_counts) // 2]


@pytest.mark.parametrize("unique", [False, True])
def test_spread_join_salts_hot_key_in_single_input_partition(
    spark, no_broadcast, unique
):
    left = spark.range(0, 600_000, 1, 3).selectExpr(
        "IF(id < 200000, 0, id) AS key", "id AS a"
    )
    row_counts = count_rows_per_task(
        spark, left, make_keyed_rows(spark, 600_000, "id", "b"), unique=unique
    )
    assert sum(row_counts) == 600_000
    assert row_counts[-1] <= 4 * row_counts[len(row_counts) // 2]


def test_spread_join_computes_expensive_input_once(spark, no_broadcast):
    n_computed = spark.sparkContext.accumulator(0)

    def count_computed_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    left = make_keyed_rows(spark, 9000, "id % 2 * id", "a")
    right = make_keyed_rows(spark, 9000, "id", "b")
    assert (
        spread_join(
            left.mapInArrow(count_computed_rows, left.schema), right, ["key"]
        ).count()
        == 9000
    )
    assert n_computed.value == 9000


@pytest.mark.parametrize(
    "left_key, right_key",
    [
        ("int(n)", "bigint(n)"),
        ("-double(-n)", "float(n)"),
        ("named_struct('a', int(n))", "named_struct('a', bigint(n))"),
    ],
    ids=["widths", "negative zero", "structs"],
)
def test_spread_join_matches_hot_keys_across_data_types(
    spark, no_broadcast, left_key, right_key
):
    left = (
        spark.range(0, 9000, 1, 8)
        .selectExpr("id % 2 * id AS n")
        .selectExpr(f"{left_key} key")
    )
    right = spark.range(9000).toDF("n").selectExpr(f"{right_key} key")
    joined = spread_join(left, right, ["key"])
    assert "_left_share" in physical_plan(joined)
    assert joined.count() == 9000


def test_spread_join_broadcasts_small_side_without_salting(spark):
    small_df = make_keyed_rows(spark, 9, "id", "b")
    joined = spread_join(make_keyed_rows(spark, 9000, "1", "a"), small_df, ["key"])
    assert "Broadcast" in physical_plan(joined)
    assert "_share" not in physical_plan(joined)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_spread_join_filters_right_side_before_shuffle_when_left_is_small(spark, how):
    left = create_literal_df(spark, [(1,), (1,), (-1,), (None,)], "key bigint")
    right = make_keyed_rows(spark, 9000, "id % 4000", "b")
    with settings(spark, autoBroadcastJoinThreshold="1k"):
        joined = spread_join(left, right, ["key"], how)
        plan = physical_plan(joined)
    assert plan.rindex("BroadcastHashJoin") > plan.rindex("Exchange hashpartitioning")
    assert_same_rows(joined, left.join(right, "key", how))


def test_spread_join_rejects_unsupported_join_type(spark):
    with pytest.raises(ValueError, match="full"):
        spread_join(spark.range(1), spark.range(1), ["id"], "full")


def test_null_safe_anti_join_treats_nulls_as_equal_in_hot_key(spark, no_broadcast):
    df = spark.range(9_000).selectExpr("IF(id < 3, id, NULL) AS a", "'x' AS b")
    existing_df = create_literal_df(
        spark, [(None, "x"), (1, "x"), (2, None)], "a bigint, b string"
    )
    assert sorted_rows(null_safe_anti_join(df, existing_df, ["a", "b"])) == [
        (0, "x"),
        (2, "x"),
    ]


@pytest.mark.parametrize("max_rows, is_broadcast", [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(
    spark, no_broadcast, max_rows, is_broadcast
):
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast


def test_latest_by_key_ranks_null_lowest_and_breaks_ties_by_value(spark):
    rows = [("x", "a", 1), ("y", "a", 1), ("z", "a", None), ("n", None, None)]
    df = create_literal_df(spark, rows, "value string, key string, version int")
    latest_df = latest_by_key(df, ["key"], ["version"])
    assert sorted_rows(latest_df) == [("n", None, None), ("y", "a", 1)]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], 2
    )
    assert sorted_rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_identity_is_gapless_over_uneven_and_empty_partitions(spark):
    df = (
        spark.range(0, 1000, 1, 10)
        .filter("id < 150 OR id % 300 = 0")
        .selectExpr("id % 3 AS n")
    )
    numbered_df = with_identity(df, "key")
    assert sorted_rows(numbered_df.select("key")) == [(key,) for key in range(153)]
    assert_same_rows(numbered_df.drop("key"), df)


def test_identity_supports_ordering_start_and_step(spark):
    with settings(spark, adaptive_enabled="false"):
        numbered_df = with_identity(
            spark.range(50), "key", [desc("id")], start=100, step=2
        )
    assert sorted_rows(numbered_df) == [(100 + 2 * n, 49 - n) for n in range(50)]


def test_identity_is_gapless_over_rows_matching_condition(spark):
    numbered_df = with_identity(
        spark.range(0, 90, 1, 4), "n", only=expr("id % 3 = 0 AND id > 29")
    )
    assert_same_rows(numbered_df.dropna(), enumerate(range(30, 90, 3)))
    assert numbered_df.count() == 90


def test_identity_handles_empty_input(spark):
    assert with_identity(spark.range(0), "key").collect() == []


def test_filter_rows_pushes_down_predicate_and_treats_null_as_false(spark):
    df = materialize(
        create_literal_df(spark, [(0, "a"), (1, "b"), (None, "c")], "n int, s string")
    )
    filtered_df = filter_rows(df, lambda row: row["n"] != 0)
    assert sorted_rows(filtered_df) == [(1, "b")]
    assert "Not(EqualTo(n,0))" in physical_plan(filtered_df)


def test_python_rule_receives_full_row(spark):
    df = create_literal_df(
        spark, [(2**60 + 1, "a"), (2, "b"), (None, "c")], "n bigint, s string"
    )
    filtered_df = filter_rows(
        df, python_rule(lambda row: row.n == 2**60 + 1 or row["n"] is None)
    )
    assert sorted_rows(filtered_df) == [(None, "c"), (2**60 + 1, "a")]


def test_sql_inputs_shadow_session_views_without_replacing_them(spark):
    spark.range(1).createOrReplaceTempView("numbers")
    query = """WITH big AS (SELECT id FROM numbers WHERE id > 0)
               SELECT id, '{}' FROM big ORDER BY -id;"""
    result = run_sql(spark, query, {"numbers": spark.range(3)})
    assert [tuple(row) for row in result.collect()] == [(2, "{}"), (1, "{}")]
    assert spark.table("numbers").count() == 1
    spark.catalog.dropTempView("numbers")


@pytest.mark.parametrize("cell_width", [1, 7, 1000])
def test_collapse_to_periods_matches_sequential_scan(spark, cell_width):
    rng = random.Random(cell_width)
    rows = [
        (key, time, rng.choice(values))
        for key, values in (("steady", "a"), ("calm", "aaaaaaab"), ("wild", "abc"))
        for time in sorted(rng.sample(range(-60, 60), 70))
    ]
    expected = []
    for key, history in groupby(rows, key=lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, key=lambda row: row[2])]
        ends = [start[1] for start in starts[1:]] + [None]
        for period_number, ((_, time, value), end) in enumerate(
            zip(starts, ends), start=1
        ):
            expected.append((key, period_number, value, time, end))
    df = create_literal_df(spark, rows, "key string, time bigint, value string")
    assert_same_rows(
        collapse_to_periods(df, "key", "time", "value", cell_width), expected
    )


def test_sessionize_splits_only_when_gap_exceeds_limit(spark):
    timestamps = [-(2**63), -11, -1, -1, 9, 20, 30, 2**63 - 1]
    df = create_literal_df(
        spark, [("k", time) for time in timestamps], "key string, time bigint"
    )
    assert sorted_rows(sessionize(df, "key", "time", 10, {"n": (F.sum, lit(1))})) == [
        ("k", 1, -(2**63), -(2**63), 1),
        ("k", 2, -11, 9, 4),
        ("k", 3, 20, 30, 2),
        ("k", 4, 2**63 - 1, 2**63 - 1, 1),
    ]


@pytest.mark.parametrize("number", ["bigint", "double"])
def test_join_nearest_matches_brute_force_search(spark, number):
    rng = random.Random(1)
    probes = [
        (key, position)
        for key in ("a", "b", None)
        for position in [*range(-200, 200), None]
    ]
    candidates = [
        (rng.choice(["a", "a", None]), rng.choice([*range(-200, 200), None]), tag % 40)
        for tag in range(150)
    ]

    def find_nearest_tag(probe_key, target):
        matches = [
            (abs(position - target), tag)
            for key, position, tag in candidates
            if None not in (probe_key, target, position)
            and key == probe_key
            and abs(position - target) <= 2
        ]
        return min(matches)[1] if matches else None

    with settings(spark, adaptive_enabled="false", shuffle_partitions="40"):
        joined = join_nearest(
            create_literal_df(spark, probes, f"key string, at {number}"),
            create_literal_df(spark, candidates, f"key string, at {number}, tag int"),
            ["key"],
            "at",
            tolerance=2,
            tie_break=["tag"],
        )
    assert_same_rows(
        joined.select("key", "at", "nearest.tag"),
        [(*p, find_nearest_tag(*p)) for p in probes],
    )


def test_join_nearest_avoids_skew_for_dense_floats_within_tolerance(spark):
    probes = spark.range(8000).selectExpr("'a' AS key", "id / 8000 AS at")
    candidates = create_literal_df(
        spark, [("a", 0.0, 0), ("a", 1.0, 1)], "key string, at double, tag int"
    )
    with settings(spark, adaptive_enabled="false", shuffle_partitions="32"):
        joined = join_nearest(probes, candidates, ["key"], "at", 1.0, ["tag"])
        matches = joined.selectExpr(
            "nearest.tag", "spark_partition_id() AS task"
        ).collect()
    assert sum(row.tag for row in matches) == 3999
    assert max(Counter(row.task for row in matches).values()) < 8000 / 4


@pytest.mark.parametrize("n_points", [1, 3])
def test_with_cluster_assigns_one_cluster_per_distinct_point_when_fewer_than_k(
    spark, n_points
):
    df = spark.range(9).selectExpr(f"id % {n_points} AS point")
    one_hot = array(*[(col("point") == axis).cast("double") for axis in range(4)])
    assignments = with_cluster(df, one_hot, "cluster", k=8).distinct().collect()
    assert sorted(row.cluster for row in assignments) == list(range(n_points))


def make_skewed_memberships(seed):
    """Return distinct (group, member) rows for three large groups and many small ones."""
    rng = random.Random(seed)
    sizes = [25, 20, 12] + [rng.randint(1, 3) for _ in range(40)]
    groups = [rng.sample(range(40), size) for size in sizes]
    return [
        (group, member) for group, members in enumerate(groups) for member in members
    ]


def make_cooccurrences(spark, items, partners):
    return Meetings(
        create_literal_df(spark, items, "group int, item int"),
        create_literal_df(spark, partners, "group int, partner int"),
    )


def count_cooccurrences(items, partners):
    counts = defaultdict(Counter)
    for item_group, item in items:
        counts[item].update(
            partner for group, partner in partners if group == item_group
        )
    return counts


@pytest.mark.parametrize("crowd_size", [0, 5, 100])
def test_top_k_cooccurrences_is_exact_for_any_large_group_threshold(
    spark, monkeypatch, crowd_size
):
    monkeypatch.setattr(cooccurrence, "CLASSES_PER_BLOCK", 5)
    items = make_skewed_memberships(1)
    partners = make_skewed_memberships(2)
    expected = [
        (item, rank, partner, counts[partner], len(counts), counts.total())
        for item, counts in count_cooccurrences(items, partners).items()
        for rank, partner in enumerate(
            sorted(counts, key=lambda p: (-counts[p], p))[:3], start=1
        )
    ]
    top_df = top_k_cooccurrences(
        make_cooccurrences(spark, items, partners), 3, crowd_size
    )
    columns = ["item", "position", "partner", "n_shared", "n_partners", "n_meetings"]
    assert_same_rows(top_df.select(columns), expected)


def test_top_k_cooccurrences_does_not_materialize_pairs_for_unique_memberships(
    spark, monkeypatch
):
    def make_memberships(column):
        """Assign each integer from 1 to 2,047 to one group per set bit."""
        bits = spark.range(1, 2048).selectExpr(
            "explode(sequence(0, 10)) AS group", f"id AS {column}"
        )
        return bits.filter(f"getbit({column}, group) = 1")

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    monkeypatch.setattr(cooccurrence, "materialize", materialize_spy)
    top_df = top_k_cooccurrences(
        Meetings(make_memberships("item"), make_memberships("partner")), k=1
    )
    expected = [
        (n, n, n.bit_count(), 2048 - 2 ** (11 - n.bit_count())) for n in range(1, 2048)
    ]
    assert_same_rows(
        top_df.select("item", "partner", "n_shared", "n_partners"), expected
    )
    assert max(df.count() for df in materialized_dfs) < 6 * 2048


def test_top_k_cooccurrences_does_not_expand_single_large_group_into_pairs(spark):
    memberships = spark.range(200_000).selectExpr("0 AS group", "id")
    top_df = top_k_cooccurrences(
        Meetings(
            memberships.toDF("group", "item"), memberships.toDF("group", "partner")
        ),
        k=1,
    )
    assert sorted_rows(top_df.groupBy("partner", "n_partners").count()) == [
        (0, 200_000, 200_000)
    ]


@pytest.mark.parametrize(
    "chain, hub",
    [(random.Random(3).sample(range(150), 150), 200), (range(150), 229)],
    ids=["shuffled", "in order"],
)
def test_connected_components_handles_chain_star_and_self_loops(spark, chain, hub):
    edges = [*zip(chain, chain[1:]), *[(hub, leaf) for leaf in range(200, 230)]]
    edges += [(300, 301), (301, 300), (300, 300), (400, 400), (None, 500)]
    groups = defaultdict(set)
    for row in connected_components(
        create_literal_df(spark, edges, "src int, dst int")
    ).collect():
        groups[row.component].add(row.node)
    assert sorted(groups.values(), key=min) == [
        set(range(150)),
        set(range(200, 230)),
        {300, 301},
    ]
    assert all(label in members for label, members in groups.items())


@pytest.mark.parametrize("crowd_size", [5, 100])
def test_page_rank_matches_power_iteration(spark, crowd_size):
    items = make_skewed_memberships(4)
    partners = make_skewed_memberships(5)
    weights = count_cooccurrences(items, partners)
    nodes = range(45)

    def transition_prob(src, dst):
        return weights[src][dst] / weights[src].total() if weights[src] else 1 / 45

    scores = dict.fromkeys(nodes, 1 / 45)
    for _ in range(3):
        scores = {
            node: 0.15 / 45
            + 0.85 * sum(scores[src] * transition_prob(src, node) for src in nodes)
            for node in nodes
        }
    ranks_df = page_rank(
        spark.range(45).selectExpr("int(id) AS node"),
        make_cooccurrences(spark, items, partners),
        iterations=3,
        crowd_size=crowd_size,
        links_per_shard=2,
    )
    assert_same_rows(ranks_df, scores.items())
