"""Exact nearest-neighbor search over sets, without shuffling or materializing candidate pairs.

With a small vocabulary, even a set's rarest token appears in a fixed fraction of all other sets, so
the number of candidate pairs grows quadratically. Sets are therefore packed into small indexed
blocks, and the blocks are joined. Pairs of sets exist only within a task, which keeps the best
matches for each left set. Block replication is bounded by the cluster's parallelism.
"""

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.operators import set_blocks
from linernotes.operators.joins import Tiling, fanout_join, lookup_join
from linernotes.storage.scratch import materialize

# Serialize the module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(set_blocks)

# Target number of tokens per block. Sets are never split, and each counts as at least MIN_HEADROOM
# tokens, which bounds the number of set pairs per pair of blocks.
BLOCK_TOKENS = 8_192
MIN_HEADROOM = 8

# Approximate number of tiles per core for the largest scopes.
TILES_PER_CORE = 8


def _block_counts(sets: DataFrame, side: str) -> DataFrame:
    n_blocks = F.ceil(
        F.sum(F.greatest(F.size("tokens"), F.lit(MIN_HEADROOM))) / BLOCK_TOKENS
    )
    return sets.groupBy("scope").agg(n_blocks.alias(f"{side}_blocks"))


def _blocks(sets: DataFrame, block_counts: DataFrame, side: str) -> DataFrame:
    """Build numbered ``(scope, <side>_block, <side>)`` blocks in the :mod:`set_blocks` format."""

    def build_postings(member: Column, position: Column) -> Column:
        owner = position.alias("owner")
        return F.transform(
            member["tokens"], lambda token: F.struct(token.alias("token"), owner)
        )

    block_id = F.pmod(F.xxhash64("item"), F.col(f"{side}_blocks")).alias(
        f"{side}_block"
    )
    block = F.struct(
        F.col("members.item").alias("items"),
        F.transform("members", lambda member: F.size(member["tokens"])).alias("sizes"),
        F.col("index.token").alias("tokens"),
        F.col("index.owner").alias("owners"),
    )
    return (
        lookup_join(sets, block_counts, ["scope"])
        .groupBy("scope", block_id)
        .agg(F.collect_list(F.struct("item", "tokens")).alias("members"))
        .withColumn(
            "index", F.sort_array(F.flatten(F.transform("members", build_postings)))
        )
        .select("scope", f"{side}_block", block.alias(side))
    )


def nearest_sets(
    left: DataFrame, right: DataFrame, within: str | None = None
) -> DataFrame:
    """Return ``(left_item, similarity, right_item)`` for each left set's best Jaccard matches.

    Both inputs must be materialized ``(item, tokens)`` DataFrames with no duplicates in ``tokens``.
    All ties are returned, and a set that shares no token with any right set is omitted. ``within``
    names an item field that must be equal and non-null on both sides of a match.
    """
    scope = F.col("item")[within] if within else F.lit(0)
    left, right = (
        sets.toDF("item", "tokens")
        .filter(F.size("tokens") > 0)
        .withColumn("scope", scope)
        for sets in (left, right)
    )
    block_counts = materialize(
        _block_counts(left, "left").join(_block_counts(right, "right"), "scope")
    )
    max_buckets = math.isqrt(
        TILES_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    )
    tiling = Tiling(
        rows=1,
        max_strips=max_buckets,
        left_number="left_block",
        right_number="right_block",
    )
    block_pairs = fanout_join(
        _blocks(left, block_counts, "left"),
        _blocks(right, block_counts, "right"),
        ["scope"],
        "inner",
        tiling,
    )
    output_schema = (
        StructType()
        .add("left_item", left.schema["item"].dataType)
        .add("similarity", "double")
        .add("right_item", right.schema["item"].dataType)
    )
    local_matches = materialize(
        block_pairs.mapInArrow(set_blocks.nearest_in_blocks, output_schema)
    )
    max_similarity = local_matches.groupBy("left_item").agg(
        F.max("similarity").alias("similarity")
    )
    return lookup_join(
        local_matches, max_similarity, ["left_item", "similarity"], "left_semi"
    )
