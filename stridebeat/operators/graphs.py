"""Iterative graph algorithms built on joins and aggregations, materialized every iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stridebeat.operators.cooccurrence import LARGE_GROUP_SIZE, Meetings
from stridebeat.operators.joins import spread_join
from stridebeat.scratch import materialize, temporary_results
from stridebeat.session import get_shuffle_partitions

LINKS_PER_SHARD = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected `(src, dst)` edges.

    Returns each `node` with a representative node as its `component`. Nodes with only self-loops
    are omitted. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges
    into the neighbour with the smallest hash, which shrinks the graph by a constant factor in
    expectation, even for a path graph.
    """
    with temporary_results(edges.sparkSession) as keep_result:
        mappings = []
        remaining_edges = materialize(_simplify_edges(edges))
        while not mappings or not remaining_edges.isEmpty():
            mapping = materialize(_choose_neighbours(remaining_edges, len(mappings)))
            mappings.append(mapping)
            contracted_edges = _relabel(
                _relabel(remaining_edges, "src", mapping), "dst", mapping
            )
            remaining_edges = materialize(_simplify_edges(contracted_edges))

        labels = mappings.pop()
        while mappings:
            labels = _relabel(mappings.pop(), "component", labels)
            labels = materialize(labels) if mappings else labels
        return keep_result(labels)


def _choose_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to a `component`: itself or a neighbour, whichever has the smallest rank.

    Two heuristics speed up star graphs, which random ranks only halve. The first iteration ranks
    nodes by value, and in every third one a node cannot choose itself, so all leaves merge into
    their hub.
    """

    def build_rank_key(node_col: str) -> Column:
        rank = xxhash64(lit(iteration), node_col) if iteration else lit(0)
        return struct(rank.alias("rank"), col(node_col).alias("node"))

    symmetric_edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    candidate = (
        build_rank_key("dst")
        if iteration % 3 == 2
        else least(build_rank_key("src"), build_rank_key("dst"))
    )
    return symmetric_edges.groupBy(col("src").alias("node")).agg(
        F.min(candidate)["node"].alias("component")
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    return (
        edges.filter(col("src") != col("dst"))
        .select(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .distinct()
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component, keeping nodes missing from `labels`."""
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    relabelled = spread_join(df, lookup, [column], "left", unique=True)
    return relabelled.withColumn(column, coalesce("_label", column)).select(df.columns)


def page_rank(
    nodes: DataFrame,
    links: Meetings,
    iterations: int = 10,
    damping: float = 0.85,
    crowd_size: int = LARGE_GROUP_SIZE,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank `score` of each distinct `node`.

    Each co-occurrence is a link from item to partner. Dangling nodes distribute their score evenly
    across all nodes, so scores sum to 1. Small groups become weighted edges, partitioned once, and
    high-degree nodes are sharded. Large groups are never expanded into edges: item contributions
    are summed per group, and each partner in the group receives the sum.
    """
    with temporary_results(nodes.sparkSession) as keep_result:
        return keep_result(
            _compute_ranks(
                nodes, links, iterations, damping, crowd_size, links_per_shard
            )
        )


def _compute_ranks(
    nodes: DataFrame,
    links: Meetings,
    iterations: int,
    damping: float,
    crowd_size: int,
    links_per_shard: int,
) -> DataFrame:
    small_groups, large_groups = links.split(crowd_size)
    edges = materialize(small_groups.counts().withColumnRenamed("item", "node"))
    weights = edges.select("node", "n_shared")
    if large_groups is not None:
        group_sizes = large_groups.partners.groupBy("group").agg(
            count("*").alias("n_shared")
        )
        large_group_weights = spread_join(
            large_groups.items, group_sizes, ["group"], unique=True
        )
        weights = weights.union(large_group_weights.select("item", "n_shared"))
    out_degrees = weights.groupBy("node").agg(
        F.sum("n_shared").alias("weight"),
        ceil(count("*") / links_per_shard).alias("shards"),
    )
    nodes = materialize(nodes.select("node").join(out_degrees, "node", "left"))
    n_nodes = max(nodes.count(), 1)

    edges = (
        materialize(
            spread_join(edges, nodes.select("node", "shards"), ["node"], unique=True)
            .withColumn("shard", pmod(xxhash64("partner"), col("shards")))
            .drop("shards")
        )
        .repartition(get_shuffle_partitions(nodes.sparkSession), "node", "shard")
        .sortWithinPartitions("node", "shard")
        .persist()
    )
    try:
        ranks = nodes.withColumn("score", lit(1.0 / n_nodes))
        for _ in range(iterations):
            dangling_mass = (
                ranks.filter(col("weight").isNull()).agg(F.sum("score")).scalar()
            )
            incoming_score = col("flow") + coalesce(dangling_mass, lit(0.0)) / n_nodes
            ranks = materialize(
                nodes.withColumn("flow", lit(0.0))
                .unionByName(
                    _compute_contributions(ranks, edges, large_groups),
                    allowMissingColumns=True,
                )
                .groupBy("node")
                .agg(
                    *[F.sum(name).alias(name) for name in ("weight", "shards", "flow")]
                )
                .withColumn("score", (1 - damping) / n_nodes + damping * incoming_score)
                .drop("flow")
            )
    finally:
        edges.unpersist()
    return ranks.select("node", "score")


def _compute_contributions(
    ranks: DataFrame, edges: DataFrame, large_groups: Meetings | None
) -> DataFrame:
    """Return each rank contribution (`flow`) from an edge or large group, and its target `node`."""
    source_nodes = ranks.filter(col("weight").isNotNull()).withColumn(
        "per_link", col("score") / col("weight")
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    contribs = edges.join(
        source_nodes.select("node", "per_link", shard_ids), ["node", "shard"]
    ).select("partner", col("per_link") * col("n_shared"))
    if large_groups is not None:
        item_contribs = source_nodes.select(col("node").alias("item"), "per_link")
        group_contribs = materialize(
            spread_join(large_groups.items, item_contribs, ["item"], unique=True)
            .groupBy("group")
            .agg(F.sum("per_link").alias("flow"))
        )
        partner_contribs = spread_join(
            large_groups.partners, group_contribs, ["group"], unique=True
        )
        contribs = contribs.union(partner_contribs.select("partner", "flow"))
    return contribs.toDF("node", "flow")
