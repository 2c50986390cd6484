import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stridebeat.llm import duckdb_sql, queries, search
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import assert_matches_table_sql, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(vectors, k):
    for query_id, query in vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, candidate)), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def search_all_pairs(vectors_df, k):
    index_df = search.build_block_index(vectors_df, block_rows=4, shard_rows=60)
    return search.search_top_k(index_df, vectors_df, k, group_rows=70)


def test_nearest_vectors_query_matches_duckdb(spark, sample_data):
    matches_df = queries.nearest_vectors(spark, sample_data)
    assert_matches_table_sql(
        matches_df, duckdb_sql.NEAREST_VECTORS, sample_data, "embeddings"
    )
    assert "Broadcast" not in physical_plan(
        matches_df
    ) and "Cartesian" not in physical_plan(matches_df)
    assert "hashpartitioning(task" not in physical_plan(matches_df)


@pytest.mark.parametrize("largest", [2, 10**9], ids=["many ties", "beyond doubles"])
def test_top_k_is_exact_with_many_duplicate_vectors(spark, largest):
    matrix = np.random.default_rng(0).integers(-largest, largest + 1, (300, 5))
    matrix[::3] = matrix[0]
    vectors = [(i - 50, row) for i, row in enumerate(matrix.tolist())]
    matches_df = search_all_pairs(create_literal_df(spark, vectors, SCHEMA), 7)
    assert_same_rows(matches_df, list(reference_top_k(vectors, 7)))


def test_prunes_most_blocks_for_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.choice([-40, 40], (20, 32))[np.arange(6000) % 20]
    matrix += rng.integers(-2, 3, matrix.shape)
    index_df = search.build_block_index(
        create_literal_df(spark, enumerate(matrix.tolist()), SCHEMA)
    )
    blocks = index_df.filter("shard = 0").toArrow()
    query_vectors = pa.table(
        {"vec_id": np.arange(100), "vector": matrix[:100].tolist()}
    )
    matches, n_scored = search.search_shard(query_vectors, blocks, 10)
    assert len(matches) == 1000 and n_scored < 0.5 * len(query_vectors) * len(blocks)


@pytest.mark.parametrize(
    "lowest, highest, weight_bytes", [(-128, 127, 1), (0, 128, 2), (-(2**15) - 1, 0, 4)]
)
def test_weights_use_narrowest_integer_type(spark, lowest, highest, weight_bytes):
    vectors_df = create_literal_df(spark, [(1, [lowest, highest])], SCHEMA)
    blocks = search.build_block_index(vectors_df).toArrow()
    assert len(blocks["forward"][0].as_py()) == 2 * weight_bytes
    # Use more queries than a task processes in one batch.
    query_vectors = pa.table(
        {"vec_id": np.arange(2, 2502), "vector": [[n, 1] for n in range(2500)]}
    )
    matches, _ = search.search_shard(query_vectors, blocks, 3)
    assert matches["score"].to_pylist() == [n * lowest + highest for n in range(2500)]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [0.5, -0.26]),
        (2, [0.5, -0.26]),
        (3, [0.1]),
        (4, []),
        (5, [-1e-9, 0.0, 3.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [1.0, -math.inf]),
        (10, [1e30]),
    ]
    duplicate_or_null_id_rows = [valid_rows[0], (3, [-2.0]), (None, [1.0])]
    df = create_literal_df(
        spark,
        valid_rows + invalid_rows + duplicate_or_null_id_rows,
        "vec_id long, embedding array<double>",
    )
    df = with_conflicting_columns(
        df.withColumn("vector", search.quantise("embedding", 64))
    )
    quantised = [
        (vec_id, [math.floor(64 * x) for x in values]) for vec_id, values in valid_rows
    ]
    assert_same_rows(search_all_pairs(df, 20), list(reference_top_k(quantised, 20)))


def test_empty_index_or_query_set_returns_no_matches(spark):
    vectors_df = create_literal_df(spark, [(1, [1]), (2, [2])], SCHEMA)
    empty_df = vectors_df.filter(lit(False))
    assert (
        search.search_top_k(search.build_block_index(empty_df), vectors_df, 3).count()
        == 0
    )
    assert (
        search.search_top_k(search.build_block_index(vectors_df), empty_df, 3).count()
        == 0
    )
