"""Exact top-k search by integer inner product, with block-max pruning.

The index splits each shard into contiguous blocks of similar vectors. Each block stores a forward
index and the maximum and minimum weight of each term (dimension). A query sorts the blocks by
their score upper bound and scores them in that order, stopping once the bound falls below its
k-th best score (Mallia, Suel and Tonellotto, 2024).

The index and the query set can be of any size: each (query group, shard) pair is processed in a
task of bounded size, which emits at most k rows per query. The index is shuffled once per group,
so groups are large and weights are stored in the narrowest integer type that fits.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from stridebeat.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    is_run_start,
    to_numpy,
)
from stridebeat.llm.batches import add_package_to_workers
from stridebeat.operators.ranking import top_k
from stridebeat.scratch import materialize
from stridebeat.session import get_shuffle_partitions

_BLOCK_SCHEMA = """
    shard int, weight_bytes int, ids array<long>, forward binary, maxima binary, minima binary"""
_MATCH_SCHEMA = "query_id long, vec_id long, score long"
# The inner product of two vectors below this squared norm cannot overflow 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_QUERY_BATCH_SIZE = 1024


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each component to floor(`scale` * x), computed in double precision.

    Returns null if any component is null or not finite.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < math.inf

    weights = transform(embedding, lambda x: floor(x.cast("double") * scale))
    return when(forall(embedding, is_finite), weights)


def build_block_index(
    vectors: DataFrame, block_rows: int = 32, shard_rows: int = 16_384
) -> DataFrame:
    """Build a materialized index, one row per block, from `vec_id` and integer `vector` columns.

    Rows with a null id, vector or component are dropped, as are vectors whose norm (over 3e9)
    could overflow a 64-bit score. Duplicate ids keep the greatest vector. Shorter vectors are
    zero-padded. Weights are stored as little-endian signed integers of `weight_bytes` bytes.
    """
    add_package_to_workers(vectors.sparkSession)
    sharded, _ = _partition_vectors(vectors, "shard", shard_rows)

    def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
        ids, matrix = to_numpy(rows["vec_id"]), _to_padded_matrix(rows["vector"])
        blocks = _cluster_into_blocks(matrix, np.argsort(ids), block_rows)
        weight_bytes = np.min_scalar_type(min(matrix.min(), ~matrix.max())).itemsize
        matrix = matrix.astype(f"<i{weight_bytes}")
        return pa.table(
            {
                "shard": pa.repeat(key[0], len(blocks)),
                "weight_bytes": np.full(len(blocks), weight_bytes, np.int32),
                "ids": [ids[block] for block in blocks],
                "forward": [matrix[block].tobytes() for block in blocks],
                "maxima": [matrix[block].max(axis=0).tobytes() for block in blocks],
                "minima": [matrix[block].min(axis=0).tobytes() for block in blocks],
            }
        )

    return materialize(
        sharded.groupBy("shard").applyInArrow(index_shard, _BLOCK_SCHEMA)
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, group_rows: int = 16_384
) -> DataFrame:
    """Return up to `k` top matches per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries follow the same schema and rules as the input of `build_block_index`. A query never
    matches its own id, and ties go to the smaller `vec_id`. If either input is empty, so is the
    result.
    """
    add_package_to_workers(index.sparkSession)
    grouped, n_groups = _partition_vectors(queries, "group", group_rows)
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    blocks = index.withColumn("group", explode(sequence(lit(0), lit(n_groups - 1))))
    shard_queries = grouped.withColumn(
        "shard", explode(sequence(lit(0), lit(last_shard)))
    )
    # The data is small but compute-heavy, so assign it round-robin to a fixed number of tasks.
    n_tasks = get_shuffle_partitions(index.sparkSession)
    task_id = (col("shard").cast("long") * n_groups + col("group")) % n_tasks
    shard_queries, blocks = (
        df.withColumn("task", task_id.cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "shard", "group")
        for df in (shard_queries, blocks)
    )
    matches = shard_queries.cogroup(blocks).applyInArrow(
        lambda group, shard: search_shard(group, shard, k)[0], _MATCH_SCHEMA
    )
    top_matches = top_k(matches, ["query_id"], [desc("score"), "vec_id"], k)
    return top_matches.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _partition_vectors(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Filter and deduplicate vectors, then hash them into partitions of up to ~`partition_rows`.

    Returns the vectors with `partition_col` added, and the number of partitions.
    """
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid_vectors = materialize(
        vectors.filter(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(col("vector").cast("array<long>")).alias("vector"))
    )
    min_partitions = math.ceil(math.sqrt(get_shuffle_partitions(vectors.sparkSession)))
    n_partitions = max(
        min_partitions, math.ceil(valid_vectors.count() / partition_rows)
    )
    return (
        valid_vectors.withColumn(
            partition_col, pmod(F.hash("vec_id"), lit(n_partitions))
        ),
        n_partitions,
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_terms: int = 1) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest vector and at least `n_terms`."""
    lengths = to_numpy(pc.list_value_length(vectors))
    matrix = np.zeros((len(lengths), lengths.max(initial=n_terms)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = to_numpy(
        pc.list_flatten(vectors)
    )
    return matrix


def _cluster_into_blocks(
    matrix: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Cluster rows into blocks by recursive bisection along their approximate principal axis."""
    if len(rows) <= block_rows:
        return [rows]
    centred = matrix[rows] - matrix[rows].mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(3):
        projection = centred @ (projection / max(np.abs(projection).max(), 1) @ centred)
    rows = rows[np.argsort(projection, kind="stable")]
    halves = np.split(rows, [math.ceil(len(rows) / block_rows / 2) * block_rows])
    return [
        block
        for half in halves
        for block in _cluster_into_blocks(matrix, half, block_rows)
    ]


def search_shard(queries: pa.Table, blocks: pa.Table, k: int) -> tuple[pa.Table, int]:
    """Return each query's top `k` matches in one shard, and the total number of blocks scored."""
    shard = _Shard(blocks)
    batch_starts = range(0, max(len(queries), 1), _QUERY_BATCH_SIZE)
    matches, n_scored = zip(
        *[
            shard.search(queries.slice(start, _QUERY_BATCH_SIZE), k)
            for start in batch_starts
        ]
    )
    return pa.concat_tables(matches), sum(n_scored)


class _Shard:
    """The blocks of one shard, deserialised for searching."""

    def __init__(self, blocks: pa.Table):
        weight_type = f"<i{to_numpy(blocks['weight_bytes']).max(initial=1)}"
        maxima, minima, forward = (
            np.frombuffer(b"".join(to_numpy(blocks[name])), weight_type)
            for name in ("maxima", "minima", "forward")
        )
        n_terms = len(maxima) // len(blocks) if len(blocks) else 1
        self._maxima = maxima.reshape(-1, n_terms).T.astype(float)
        self._minima = minima.reshape(-1, n_terms).T.astype(float)
        self._ids = to_numpy(blocks["ids"])
        block_ends = counts_to_offsets([len(ids) for ids in self._ids])[1:-1]
        self._forward = [
            block.T for block in np.split(forward.reshape(-1, n_terms), block_ends)
        ]

    def search(self, queries: pa.Table, k: int) -> tuple[pa.Table, int]:
        """Return the top `k` matches for a batch of queries, and the number of blocks scored.

        Each query visits blocks in descending order of upper bound. Queries advance together in
        rounds that double in size, so all queries that reach a block in the same round score it
        with a single matrix multiplication.
        """
        query_ids = to_numpy(queries["vec_id"])
        weights, upper_bounds = self._weights_and_bounds(queries["vector"])
        block_order = np.argsort(-upper_bounds, axis=1)
        top_matches = _TopKMatches(len(query_ids), k)
        n_visited = n_scored = 0
        while True:
            next_blocks = block_order[:, n_visited : 2 * n_visited + 1]
            is_candidate = (
                np.take_along_axis(upper_bounds, next_blocks, 1)
                >= top_matches.kth_score[:, None]
            )
            rows, cols = np.nonzero(is_candidate)
            if not len(rows):
                break
            by_block = np.argsort(next_blocks[rows, cols])
            rows, block_ids = rows[by_block], next_blocks[rows, cols][by_block]
            run_starts = np.flatnonzero(is_run_start(block_ids))
            for block, query_rows in zip(
                block_ids[run_starts], np.split(rows, run_starts[1:])
            ):
                scores = (weights[query_rows] @ self._forward[block]).astype(np.int64)
                is_not_self = self._ids[block] != query_ids[query_rows, None]
                top_matches.offer(query_rows, self._ids[block], scores, is_not_self)
            top_matches.settle()
            n_visited = 2 * n_visited + 1
            n_scored = n_scored + len(rows)
        rows, ids, scores = top_matches.matches[0]
        return (
            pa.table({"query_id": query_ids[rows], "vec_id": ids, "score": scores}),
            n_scored,
        )

    def _weights_and_bounds(
        self, vectors: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query weights in a dtype that scores exactly, and per-block score upper bounds."""
        maxima, minima = self._maxima, self._minima
        weights = _to_padded_matrix(vectors, len(maxima))[:, : len(maxima)]
        magnitude = (np.abs(weights) @ np.maximum(maxima, -minima)).max(initial=0)
        # Doubles multiply fastest and are exact for small weights; bounds allow for rounding error.
        upper_bounds = (
            weights.clip(min=0) @ maxima
            + weights.clip(max=0) @ minima
            + magnitude * 2**-40
        )
        return weights.astype(float if magnitude < 2**52 else np.int64), upper_bounds


class _TopKMatches:
    """Running top-k matches as (query rows, ids, scores), with each query's k-th as a threshold."""

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self._kth_id = np.zeros(n_queries, np.int64)
        self.kth_score = np.full(n_queries, np.iinfo(np.int64).min)
        self.matches = [(np.zeros(0, np.int64),) * 3]

    def offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ):
        """Buffer eligible entries of `scores` (queries x ids) that beat the query's k-th match."""
        kth_score = self.kth_score[rows, None]
        kth_id = self._kth_id[rows, None]
        beats_threshold = (scores > kth_score) | (
            (scores == kth_score) & (ids < kth_id)
        )
        row_indices, col_indices = np.nonzero(beats_threshold & is_eligible)
        self.matches.append(
            (rows[row_indices], ids[col_indices], scores[row_indices, col_indices])
        )

    def settle(self) -> None:
        """Merge the buffered matches, keep the top k per query and update the thresholds."""
        rows, ids, scores = map(np.concatenate, zip(*self.matches))
        order = np.lexsort((ids, -scores, rows))
        ranks = concat_ranges(1, np.bincount(rows))
        top_indices = order[ranks <= self._k]
        kth_indices = order[ranks == self._k]
        self.matches = [(rows[top_indices], ids[top_indices], scores[top_indices])]
        self.kth_score[rows[kth_indices]], self._kth_id[rows[kth_indices]] = (
            scores[kth_indices],
            ids[kth_indices],
        )
