"""Song recommendations from collaborative filtering on play history.

Implicit-feedback ALS (Hu, Koren and Volinsky, 2008) learns a factor vector for every listener and
song. A song's score for a listener is the inner product of the two.

Scoring every song for every listener would be quadratic, so several rounds of random-hyperplane
LSH (Charikar, 2002) group similar listeners into small clusters (the `circle` column). A listener's
candidates are the most popular songs in their clusters and overall, which yields about as many
candidates as there are plays.

Candidates are never shuffled or materialized. A listener's vector and played songs are joined to
each cluster's most popular tracks and scored in place, and only the top few songs are emitted.
"""

import math
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from stridebeat.functions.text import has_text
from stridebeat.operators.frames import drop_nulls, is_column_scan, union_all
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import build_value_dictionary, top_k, with_identity
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import run_concurrently
from stridebeat.star.transforms import filter_plays

_RANK = 16
_CLUSTERS_PER_LISTENER = 3
_LISTENERS_PER_CLUSTER = 40
_EXTRA_CANDIDATES = 20
_PAIRS_PER_BLOCK = 5_000_000
_MIN_BLOCKS = 8

# A shared account may have played millions of songs, so long track lists are sharded by hash.
_TRACKS_PER_SHARD = 512
_SHARD_KEY = ["circle", "n_parts", "part"]


def recommend_songs(events: DataFrame, k: int = 10) -> DataFrame:
    """Recommend the `k` highest-scoring unplayed candidates for each listener.

    Returns `userid`, `position` (1-based), `artist`, `song` and `score`. A listener gets fewer
    rows only if they have fewer than `k` unplayed songs left.
    """
    spark = events.sparkSession
    valid_plays = drop_nulls(filter_plays(events), ["artist", "song"]).filter(
        has_text(col("userid"))
    )
    with temporary_results(spark) as keep:
        listeners, songs, pairs = _encode_ids(
            valid_plays.select("userid", "artist", "song")
        )
        user_factors, item_factors = _factorise(pairs)
        listener_shards = _build_listener_shards(
            pairs, user_factors, k + _EXTRA_CANDIDATES
        )
        candidates = spread_join(
            listener_shards,
            _build_candidate_shards(listener_shards, item_factors),
            _SHARD_KEY,
            unique=True,
        )
        scored = _get_top_unplayed_tracks(candidates, k)
        top_tracks = materialize(
            top_k(scored, ["listener"], [desc("score"), "track"], k)
        )
        decoded = spread_join(top_tracks, songs, ["track"], unique=True).join(
            listeners, "listener"
        )
        return keep(decoded.select("userid", "position", "artist", "song", "score"))


def _encode_ids(plays: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the `listener` and `track` ID dictionaries, and the distinct ID pairs."""
    plays = plays if is_column_scan(plays) else materialize(plays)
    listeners, songs = run_concurrently(
        plays.sparkSession,
        lambda: build_value_dictionary(plays, ["userid"], "listener"),
        lambda: build_value_dictionary(plays, ["artist", "song"], "track"),
    )
    with_ids = spread_join(plays, songs, ["artist", "song"], unique=True).select(
        "userid", "track"
    )
    with_ids = spread_join(with_ids, listeners, ["userid"], unique=True)
    pairs = with_ids.select(col("listener").cast("int"), col("track").cast("int"))
    return listeners, songs, materialize(pairs.distinct())


def _inner_product(left: Column, right: Column) -> Column:
    return reduce(add, (left[n].cast("double") * right[n] for n in range(_RANK)))


def _factorise(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the `listener` factors (`taste`) and `track` factors (`trait`)."""
    n_pairs = pairs.count()
    if n_pairs == 0:
        empty_factors = materialize(
            pairs.select("listener", array().cast("array<float>"))
        )
        return empty_factors.toDF("listener", "taste"), empty_factors.toDF(
            "track", "trait"
        )
    n_blocks = max(n_pairs // _PAIRS_PER_BLOCK, _MIN_BLOCKS)
    model = ALS(
        userCol="listener",
        itemCol="track",
        ratingCol="played",
        implicitPrefs=True,
        rank=_RANK,
        maxIter=6,
        regParam=0.1,
        alpha=1.0,
        numUserBlocks=n_blocks,
        numItemBlocks=n_blocks,
        checkpointInterval=4,
        seed=1,
    ).fit(pairs.withColumn("played", lit(1.0)))
    return (
        materialize(model.userFactors.toDF("listener", "taste")),
        materialize(model.itemFactors.toDF("track", "trait")),
    )


def _track_shard() -> Column:
    return pmod(xxhash64("track"), col("n_parts")).cast("int").alias("part")


def _build_listener_shards(
    pairs: DataFrame, user_factors: DataFrame, n_new: int
) -> DataFrame:
    """Build one row per `listener`, cluster (`circle`) and shard (`part`).

    Each row holds the listener's factors (`taste`) and played tracks in that shard (`heard`).
    Their candidates are the unplayed tracks among the cluster's `reach` most popular.
    """
    # With `n` songs played, the top `n_new` unplayed songs are always within the top `n + n_new`.
    rank_limit = count("*") + n_new
    # Power-of-two shard counts keep the total size of all shardings of a cluster's ranking within
    # a small multiple of the largest.
    n_shards = F.pow(2, ceil(log2(ceil(rank_limit / _TRACKS_PER_SHARD)))).cast("int")
    listener_stats = materialize(
        pairs.groupBy("listener").agg(
            rank_limit.alias("reach"), n_shards.alias("n_parts")
        )
    )
    heavy_listeners = materialize(
        listener_stats.filter(col("n_parts") > 1).drop("reach")
    )
    played_tracks = (
        spread_join(pairs, heavy_listeners, ["listener"], "left", unique=True)
        .fillna(1, ["n_parts"])
        .groupBy("listener", _track_shard())
        .agg(sort_array(collect_list("track")).alias("heard"))
    )
    listener_shards = materialize(
        _assign_clusters(user_factors)
        .join(listener_stats, "listener")
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        .join(played_tracks, ["listener", "part"], "left")
        .withColumn("heard", coalesce("heard", array()))
    )
    # Unlike an explode, a union of scans can be joined without being materialized again.
    return union_all(
        listener_shards.withColumn("circle", col("circles")[n]).drop("circles")
        for n in range(1 + _CLUSTERS_PER_LISTENER)
    )


def _build_candidate_shards(
    listener_shards: DataFrame, item_factors: DataFrame
) -> DataFrame:
    """Shard each cluster's popularity ranking, truncated to the largest `reach` that uses it.

    Each shard's `entries` hold the 0-based rank (`place`), `track` and factors (`trait`).
    """
    cluster_tracks = listener_shards.select("circle", explode("heard").alias("track"))
    cluster_tracks = cluster_tracks.groupBy("circle", "track").count()
    # Rank all clusters with one distributed sort; a window would rank each in a single task.
    rankings = with_identity(
        cluster_tracks, "chart_position", ["circle", desc("count"), "track"]
    )
    cluster_offsets = rankings.groupBy("circle").agg(
        F.min("chart_position").alias("first")
    )
    shard_specs = (
        listener_shards.groupBy("circle", "n_parts")
        .agg(F.max("reach").alias("reach"))
        .groupBy("circle")
        .agg(collect_list(struct("n_parts", "reach")).alias("cuts"))
    )
    top_tracks = (
        spread_join(
            rankings,
            materialize(cluster_offsets.join(shard_specs, "circle")),
            ["circle"],
            unique=True,
        )
        .withColumn("place", col("chart_position") - col("first"))
        .select("circle", "place", "track", inline("cuts"))
        .filter(col("place") < col("reach"))
        .drop("reach")
    )
    return (
        spread_join(top_tracks, item_factors, ["track"], unique=True)
        .groupBy("circle", "n_parts", _track_shard())
        .agg(collect_list(struct("place", "track", "trait")).alias("entries"))
    )


def _get_top_unplayed_tracks(candidates: DataFrame, k: int) -> DataFrame:
    """Return the deduplicated `listener`, `track` and `score` of each listener shard's top `k`."""

    def is_candidate(entry: Column) -> Column:
        return (entry["place"] < col("reach")) & ~array_contains(
            "heard", entry["track"]
        )

    def to_sort_key(entry: Column) -> Column:
        negated_score = -_inner_product(col("taste"), entry["trait"])
        return struct(negated_score.alias("loss"), entry["track"].alias("track"))

    ranked = sort_array(transform(F.filter("entries", is_candidate), to_sort_key))
    top_tracks = candidates.select("listener", inline(F.slice(ranked, 1, max(k, 0))))
    return top_tracks.groupBy("listener", "track").agg((-F.min("loss")).alias("score"))


def _assign_clusters(user_factors: DataFrame) -> DataFrame:
    """Add LSH cluster IDs (`circles`) to each listener's factors; the first cluster is global."""
    # Normalize the vectors: only direction matters, as the norm reflects listening volume.
    vector = col("taste")
    with_norm = user_factors.withColumn(
        "length", sqrt(_inner_product(vector, vector) + 1e-24)
    )
    unit_vector = [f"taste[{n}] / length" for n in range(_RANK)]
    means = [f"avg({x})" for x in unit_vector]
    n_listeners, *centroid = with_norm.selectExpr("count(*)", *means).first()
    n_planes = math.floor(math.log2(max(1, n_listeners / _LISTENERS_PER_CLUSTER)))
    plane_sets = np.random.default_rng(1).normal(
        size=(_CLUSTERS_PER_LISTENER, n_planes, _RANK)
    )

    def is_above_plane(plane: np.ndarray) -> Column:
        projection = expr(
            " + ".join(f"{x} * {weight}D" for x, weight in zip(unit_vector, plane))
        )
        return projection > float(plane @ centroid)

    cluster_ids = [
        xxhash64(lit(n), *map(is_above_plane, planes))
        for n, planes in enumerate([[], *plane_sets])
    ]
    return with_norm.select("listener", "taste", array(*cluster_ids).alias("circles"))
