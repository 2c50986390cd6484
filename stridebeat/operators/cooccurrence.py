"""Item-partner co-occurrence counts within groups, such as timestamps or session slots.

Generating all pairs in a group is quadratic when the group is large on both sides. Only groups
with few members on one side are joined directly, which is linear in the input. Members that occur
in exactly the same large groups are first collapsed into equivalence classes and counted per
class. To scale to many classes, each task counts a pair of class blocks in a dense matrix tile and
emits only the required cells and the totals. All counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    row_number,
    struct,
    xxhash64,
)

from stridebeat.functions.times import floor_div
from stridebeat.operators.joins import spread_join
from stridebeat.operators.ranking import top_k, with_identity
from stridebeat.scratch import materialize
from stridebeat.session import get_shuffle_partitions

LARGE_GROUP_SIZE = 32
CLASSES_PER_BLOCK = 1024

_TILE_KEY = ["item_block", "partner_block"]
_OVERLAP_SCHEMA = "item_class long, partner_class long, n_crowds long, n_partners long, n_meetings long"


@dataclass(frozen=True)
class Meetings:
    """Group memberships, as distinct `(group, item)` and `(group, partner)` rows.

    An item and a partner co-occur when they share a group. Both DataFrames are read several times,
    so they should be materialized or cheap to compute.
    """

    items: DataFrame
    partners: DataFrame

    def split(
        self, crowd_size: int = LARGE_GROUP_SIZE
    ) -> tuple["Meetings", "Meetings | None"]:
        """Split into small groups and large ones (over `crowd_size` on both sides), if any."""
        # Group sizes are counted by hash. A collision can only classify a small group as large.
        items, partners = (
            side.withColumn("_hash", xxhash64("group"))
            for side in (self.items, self.partners)
        )

        def find_large_groups(members: DataFrame) -> DataFrame:
            return materialize(
                members.groupBy("_hash").count().filter(col("count") > crowd_size)
            )

        large_groups = find_large_groups(items)
        if not large_groups.isEmpty():
            large_groups = find_large_groups(
                spread_join(partners, large_groups, ["_hash"], "left_semi")
            )
        if large_groups.isEmpty():
            return self, None

        def filter_groups(how: str) -> Meetings:
            sides = (
                spread_join(side, large_groups, ["_hash"], how)
                for side in (items, partners)
            )
            return Meetings(*[materialize(side.drop("_hash")) for side in sides])

        return filter_groups("left_anti"), filter_groups("left_semi")

    def counts(self) -> DataFrame:
        """Return each `item` and `partner` pair with `n_shared`, its number of shared groups."""
        pairs = spread_join(self.items, self.partners, ["group"])
        return pairs.groupBy("item", "partner").agg(count("*").alias("n_shared"))


def top_k_cooccurrences(
    memberships: Meetings, k: int, crowd_size: int = LARGE_GROUP_SIZE
) -> DataFrame:
    """Return each item's top `k` partners by co-occurrence count, ties broken by smaller partner.

    Returns `item`, `position`, `partner` and `n_shared`, and two totals over all of the item's
    partners: `n_partners` and `n_meetings`. `crowd_size` affects the plan, never the result.
    """
    small_groups, large_groups = memberships.split(crowd_size)
    direct_counts = materialize(small_groups.counts())
    if large_groups is None:
        candidates = direct_counts
        partial_totals = direct_counts.select(
            "item", lit(1).alias("n_partners"), "n_shared"
        )
    else:
        candidates, partial_totals = _add_large_group_counts(
            direct_counts, large_groups, k
        )
    totals = partial_totals.groupBy("item").agg(
        F.sum("n_partners").alias("n_partners"), F.sum("n_shared").alias("n_meetings")
    )
    return top_k(candidates, ["item"], [desc("n_shared"), "partner"], k).join(
        totals, "item"
    )


def _build_equivalence_classes(
    members: DataFrame, role: str
) -> tuple[DataFrame, DataFrame]:
    """Return each member's class ID, and the classes present in each group and block.

    A class is identified by a 128-bit digest of its groups. Blocks co-locate classes with the same
    minimum group hash. Within a block, slots are ordered by each class's smallest member.
    """
    class_col = f"{role}_class"
    block_col = f"{role}_block"
    hash1, hash2 = (xxhash64(lit(seed), "group") for seed in (1, 2))
    digest = struct(F.min(hash1), bit_xor(hash1), bit_xor(hash2)).alias("digest")
    member_digests = materialize(members.groupBy(role).agg(digest))
    classes = member_digests.groupBy("digest").agg(
        F.min(role).alias(role), count("*").alias("size")
    )
    classes = materialize(
        with_identity(classes, "number", ["digest"])
        .withColumn(block_col, floor_div(col("number"), CLASSES_PER_BLOCK))
        .withColumn(
            "slot", row_number().over(Window.partitionBy(block_col).orderBy(role)) - 1
        )
        .withColumn(class_col, col(block_col) * CLASSES_PER_BLOCK + col("slot"))
    )
    member_classes = spread_join(
        member_digests, classes.select("digest", class_col), ["digest"], unique=True
    )
    class_list = collect_list(struct("slot", "size"))
    group_blocks = (
        spread_join(members, classes, [role], unique=True)
        .groupBy("group", block_col)
        .agg(
            class_list["slot"].alias(f"{role}_slots"),
            class_list["size"].alias(f"{role}_sizes"),
        )
    )
    return materialize(member_classes.drop("digest")), materialize(group_blocks)


def _count_class_overlaps(
    block_pairs: DataFrame, required_pairs: DataFrame, k: int
) -> DataFrame:
    """Count shared large groups for `required_pairs` and each item class's top `k` per block.

    The count is returned as `n_crowds`. The top-ranked row for each item class and partner block
    also carries the totals over that block: `n_partners` and `n_meetings`.
    """
    width = CLASSES_PER_BLOCK

    def count_tile(
        tile_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((width, width), np.int64)
        class_sizes = np.zeros(width, np.int64)
        output_mask = np.zeros((width, width), bool)
        for batch in batches:
            arrays = batch.select(
                ["item_slots", "partner_slots", "partner_sizes"]
            ).columns
            for item_slots, partner_slots, n_members in zip(
                *[column.to_numpy(False) for column in arrays]
            ):
                if n_members is None:
                    output_mask[item_slots, partner_slots] = True
                else:
                    counts[np.ix_(item_slots, partner_slots)] += 1
                    class_sizes[partner_slots] = n_members
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        counts = counts[nonzero_rows]
        output_mask = output_mask[nonzero_rows]
        top_slots = np.argsort(-counts, axis=1, kind="stable")[:, :k]
        np.put_along_axis(output_mask, top_slots, True, axis=1)
        row_idx, col_idx = np.nonzero(output_mask & (counts > 0))
        is_top_ranked = col_idx == top_slots[row_idx, 0]
        yield pa.record_batch(
            {
                "item_class": tile_key[0].as_py() * width + nonzero_rows[row_idx],
                "partner_class": tile_key[1].as_py() * width + col_idx,
                "n_crowds": counts[row_idx, col_idx],
                "n_partners": ((counts > 0) @ class_sizes)[row_idx] * is_top_ranked,
                "n_meetings": (counts @ class_sizes)[row_idx] * is_top_ranked,
            }
        )

    for role in ("item", "partner"):
        class_id = col(f"{role}_class")
        coords = {
            "block": floor_div(class_id, width),
            "slots": array((class_id % width).cast("int")),
        }
        required_pairs = required_pairs.withColumns(
            {f"{role}_{suffix}": value for suffix, value in coords.items()}
        )
    # These tasks are compute-heavy, so set the partition count explicitly, not by input size.
    return (
        block_pairs.unionByName(required_pairs, allowMissingColumns=True)
        .select(*_TILE_KEY, "item_slots", "partner_slots", "partner_sizes")
        .repartition(get_shuffle_partitions(block_pairs.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(count_tile, _OVERLAP_SCHEMA)
    )


def _add_large_group_counts(
    direct_counts: DataFrame, large_groups: Meetings, k: int
) -> tuple[DataFrame, DataFrame]:
    """Add large-group counts and return each item's top-`k` candidate pairs and partial totals."""
    item_classes, item_blocks = _build_equivalence_classes(large_groups.items, "item")
    partner_classes, partner_blocks = _build_equivalence_classes(
        large_groups.partners, "partner"
    )
    class_cols = ["item_class", "partner_class"]
    direct_pairs = spread_join(
        direct_counts, item_classes, ["item"], "left", unique=True
    )
    direct_pairs = materialize(
        spread_join(direct_pairs, partner_classes, ["partner"], "left", unique=True)
    )
    block_pairs = spread_join(item_blocks, partner_blocks, ["group"])
    class_counts = materialize(
        _count_class_overlaps(
            block_pairs, direct_pairs.select(class_cols).dropna().distinct(), k
        )
    )
    overlaps = class_counts.select(*class_cols, "n_crowds")
    direct_pairs = materialize(
        spread_join(direct_pairs, overlaps, class_cols, "left", unique=True).select(
            "item",
            "partner",
            "n_shared",
            coalesce("n_crowds", lit(0)).alias("n_crowds"),
        )
    )

    # Partners in a class tie on large-group counts, so only its k smallest can rank on those alone.
    smallest_partners = top_k(partner_classes, ["partner_class"], ["partner"], k).drop(
        "position"
    )
    class_top_k = top_k(
        spread_join(overlaps, smallest_partners, ["partner_class"]),
        ["item_class"],
        [desc("n_crowds"), "partner"],
        k,
    ).select("item_class", "partner", col("n_crowds").alias("n_shared"))
    candidates = (
        direct_pairs.select(
            "item", "partner", (col("n_shared") + col("n_crowds")).alias("n_shared")
        )
        .unionByName(
            spread_join(item_classes, materialize(class_top_k), ["item_class"]).drop(
                "item_class"
            )
        )
        .groupBy("item", "partner")
        .agg(F.max("n_shared").alias("n_shared"))
    )

    class_totals = class_counts.groupBy("item_class").agg(
        F.sum("n_partners").alias("n_partners"), F.sum("n_meetings").alias("n_shared")
    )
    small_group_totals = direct_pairs.select(
        "item", (col("n_crowds") == 0).cast("bigint").alias("n_partners"), "n_shared"
    )
    large_group_totals = spread_join(
        item_classes, class_totals, ["item_class"], unique=True
    )
    return candidates, small_group_totals.unionByName(
        large_group_totals.drop("item_class")
    )
