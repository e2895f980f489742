"""Connected components by randomised contraction.

Each iteration ranks the nodes by a newly seeded hash, shuffles the edges into blocks and contracts
each block's local components into their lowest-ranked nodes. A node that appears in several blocks
links its roots in them, and those edges form the next, smaller graph. In expectation an iteration
removes at least a third of the nodes (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020), so the number of iterations is logarithmic regardless of graph diameter. The edges
of a high-degree node are spread over many blocks.
"""

import math
from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators import edge_blocks
from linernotes.operators.joins import lookup_join
from linernotes.storage.scratch import materialize, materialize_measured

# Maximum number of edges a task holds in memory at once, at about 200 bytes each.
BLOCK_EDGES = 1_000_000

# Pickle the module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(edge_blocks)


def _block_roots(
    edges: DataFrame, seed: int, block_edges: int, most_edges: float
) -> DataFrame:
    """Return ``(node, root)`` for each block that a node appears in."""

    def rank(node_col: str) -> Column:
        # For a fixed seed this hash is a permutation of the 64-bit integers, so ranks never tie.
        return F.xxhash64(F.lit(seed), node_col)

    is_descending = rank("src") > rank("dst")
    directed = edges.filter(F.col("src") != F.col("dst")).select(
        F.when(is_descending, F.col("src")).otherwise(F.col("dst")).alias("high"),
        F.when(is_descending, F.col("dst")).otherwise(F.col("src")).alias("low"),
    )
    fits_one_block = most_edges < block_edges
    blocks = (
        directed.repartition(1)
        if fits_one_block
        else directed.hint("rebalance", "high")
    )
    return blocks.withColumns(
        {"high_rank": rank("high"), "low_rank": rank("low")}
    ).mapInArrow(
        partial(edge_blocks.contract_blocks, block_edges=block_edges),
        "node bigint, root bigint, opens_block boolean",
    )


def connected_components(
    edges: DataFrame, block_edges: int = BLOCK_EDGES, most_edges: float = math.inf
) -> DataFrame:
    """Return ``(node, component)`` for each node with an undirected ``(src, dst)`` edge to another.

    ``component`` is an arbitrary representative node. If the edge count is already known, passing
    it as ``most_edges`` can save an iteration.
    """
    levels = []
    for seed in count():
        roots, metrics = materialize_measured(
            _block_roots(edges, seed, block_edges, most_edges),
            n_blocks=F.count_if("opens_block"),
            n_roots=F.count("*"),
        )
        if metrics["n_blocks"] <= 1:
            break
        most_edges = metrics["n_roots"]
        representatives = roots.groupBy("node").agg(F.min("root").alias("survivor"))
        levels.append(representatives)
        links = lookup_join(roots, representatives, ["node"])
        edges = links.select(
            F.col("root").alias("src"), F.col("survivor").alias("dst")
        ).distinct()

    components = roots.select("node", F.col("root").alias("component"))
    for representatives in reversed(levels):
        coarse_components = components.withColumnRenamed("node", "survivor")
        components = lookup_join(
            representatives, coarse_components, ["survivor"], "left"
        ).select("node", F.coalesce("component", "survivor").alias("component"))
    return materialize(components) if levels else components


def add_cluster_stats(
    members: DataFrame, member_col: Column | str, cluster_keys: list[str]
) -> DataFrame:
    """Add each cluster's smallest member as ``first_member`` and its ``cluster_size``."""
    members = materialize(members)
    cluster_stats = members.groupBy(*cluster_keys).agg(
        F.min(member_col).alias("first_member"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, cluster_stats, cluster_keys)
