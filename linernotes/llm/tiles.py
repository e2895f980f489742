"""Partition groups of any size into bounded tiles for vectorised pairwise comparison."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linernotes.operators.joins import lookup_join
from linernotes.session import shuffle_partitions


def tile_non_core_pairs(
    members: DataFrame, group_col: str, weight: Column, block_weight: int
) -> DataFrame:
    """Replicate members so that every pair involving a non-core member shares a ``tile``.

    ``members`` must have ``node`` and ``in_core`` columns. A group's core consists of the members
    already known to belong to one cluster. Core and non-core members are hashed into separate
    blocks of about ``block_weight``. ``block`` is the member's own block, and ``tile`` is
    ``(low, high)``, the one or two blocks in the tile. Duplicates are all in the core, so the cost
    scales with the non-core size times the group size instead of quadratically with the group size.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_weight)

    in_core = F.col("in_core")
    non_core_blocks = F.col("rim_blocks")
    core_blocks = F.col("core_blocks")
    block_counts = members.groupBy(group_col).agg(
        count_blocks(~in_core).alias("rim_blocks"),
        count_blocks(in_core).alias("core_blocks"),
    )
    node_hash = F.xxhash64("node")
    block = F.when(in_core, non_core_blocks + F.pmod(node_hash, core_blocks)).otherwise(
        F.pmod(node_hash, non_core_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_core, non_core_blocks).otherwise(non_core_blocks + core_blocks) - 1,
    )
    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    return (
        lookup_join(members, block_counts.filter(non_core_blocks > 0), [group_col])
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("partner"),
        )
        .withColumn("tile", F.struct(low.alias("low"), high.alias("high")))
        .drop("partner")
    )


def tile_cross_join(
    left: DataFrame, right: DataFrame, group_col: str, block_rows: int
) -> GroupedData:
    """Group rows into tiles so that each left-right pair in a group appears in exactly one tile.

    Both sides are hashed on ``node`` into blocks of about ``block_rows`` rows. A tile contains one
    block from each side, distinguished by ``on_left``. Either block may be empty.
    """
    on_left = F.col("on_left")
    sides = {"left_block": on_left, "right_block": ~on_left}
    combined = left.withColumn("on_left", F.lit(True)).unionByName(
        right.withColumn("on_left", F.lit(False)), allowMissingColumns=True
    )
    block_counts = combined.groupBy(group_col).agg(
        *(
            F.ceil(F.count_if(side) / block_rows).alias(f"{name}s")
            for name, side in sides.items()
        )
    )
    tiled = lookup_join(
        combined,
        block_counts.filter(F.least("left_blocks", "right_blocks") > 0),
        [group_col],
    )
    for name, side in sides.items():
        n_blocks = F.col(f"{name}s")
        own_block = F.pmod(F.xxhash64("node"), n_blocks)
        all_blocks = F.sequence(F.lit(0), n_blocks - 1)
        tiled = tiled.withColumn(
            name, F.explode(F.when(side, F.array(own_block)).otherwise(all_blocks))
        )
    tile_cols = [group_col, *sides]
    return tiled.repartition(shuffle_partitions(left.sparkSession), *tile_cols).groupBy(
        *tile_cols
    )
