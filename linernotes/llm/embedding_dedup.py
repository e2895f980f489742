"""Group near-duplicate embeddings by cosine similarity, using sorted random projections.

In each pass, a vector's sort key is the concatenated sign bits of its random projections, so
similar vectors tend to share a long prefix (Charikar, "Similarity estimation techniques from
rounding algorithms", 2002). Vectors are sorted by key and compared within a bounded sliding window.
The verified pairs from all passes are then merged into groups (connected components).

A group larger than the window saturates it, so adjacent vectors can miss their neighbours. Members
of such a group are therefore compared exactly with every external vector that the triangle
inequality cannot prune, and the remaining vectors get additional passes without those members.

Because a window cannot cover all neighbours of a vector in a large group, edges are then counted
exactly within each group. By the triangle inequality, members within half the threshold angle of a
pivot form a clique (the core), so only pairs with a non-core member are compared, in tiles.
Identical vectors are deduplicated into one node up front, and the full set of pairs is never
materialized.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.links import (
    EDGE_SCHEMA,
    find_connected_components,
    build_spanning_edges,
)
from linernotes.llm.projections import (
    normalize_vectors,
    estimate_passes_from_density,
    estimate_required_passes,
    rank_nodes_per_pass,
)
from linernotes.llm.staging import settle, materialize_with_metrics, working_tables
from linernotes.llm.tiles import tile_cross_join, tile_non_core_pairs
from linernotes.operators.edge_blocks import min_component_labels
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import union_all
from linernotes.session import shuffle_partitions

# Number of windows per block of sorted vectors. Adjacent blocks overlap by one window.
WINDOWS_PER_BLOCK = 16

# Number of group members per block. Each tile holds two blocks.
BLOCK_VECTORS = 1024

# Each pass shuffles every vector once. This many passes share a shuffle, which is then cleaned up.
PASSES_PER_SHUFFLE = 6

# Subtracted from the cosine of a group's search radius so rounding error cannot prune a neighbour.
_RADIUS_TOLERANCE = 1e-6


def _find_window_edges(block: pa.Table, threshold: float, window: int) -> pa.Table:
    """Compare each vector with those in its window and return spanning edges for the matches.

    The similarity matrix is computed in chunks along its diagonal.
    """
    block = block.sort_by("rank")
    unit_vectors, dims = normalize_vectors(block["embedding"])
    pairs = []
    for start in range(0, len(unit_vectors), window):
        cosines = (
            unit_vectors[start : start + window]
            @ unit_vectors[start : start + 2 * window].T
        )
        pairs.append(
            np.add(
                np.divmod(np.flatnonzero(cosines >= threshold), len(cosines.T)), start
            )
        )
    left, right = np.hstack(pairs)
    is_valid = (left < right) & (right <= left + window) & (dims[left] == dims[right])
    roots = min_component_labels(len(block), left[is_valid], right[is_valid])
    return build_spanning_edges(block["node"].to_numpy(), roots)


def _run_passes(
    nodes: DataFrame, passes: range, threshold: float, window: int
) -> DataFrame:
    """Find edges between window neighbours. Blocking by rank avoids skew from duplicate keys."""
    # The first window of each block is also appended to the previous block.
    block_size = WINDOWS_PER_BLOCK * window
    block_range = (
        F.floor(rank / block_size) for rank in (F.col("rank") - window, F.col("rank"))
    )
    return (
        rank_nodes_per_pass(nodes, passes)
        .select("node", "rank", F.explode(F.sequence(*block_range)).alias("block"))
        .join(nodes.select("node", "embedding"), "node")
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_window_edges(block, threshold, window), EDGE_SCHEMA
        )
    )


def _count_tile_neighbors(tile: pa.Table, threshold: float) -> pa.Table:
    unit_vectors, _ = normalize_vectors(tile["embedding"])
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    np.fill_diagonal(adjacency, False)
    low_block, high_block = tile["tile"][0].values()
    if low_block != high_block:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks
    return pa.table(
        {"node": tile["node"], "n_near": adjacency @ tile["copies"].to_numpy()}
    )


def _summarize_groups(
    members: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Return ``(digest, n_near, group_id)`` for each node that has an edge.

    ``n_near`` is the total row count of the node's neighbours, excluding its own copies.
    """
    core_cosine = math.cos(math.acos(threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_near_pivot(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        return pa.array(
            (normalize_vectors(vectors)[0] * normalize_vectors(pivots)[0]).sum(1)
            >= core_cosine
        )

    pivots = members.groupBy("component").agg(
        F.min_by("embedding", "digest").alias("pivot"),
        F.min("first_id").alias("group_id"),
    )
    flagged_members = settle(
        lookup_join(members, pivots, ["component"])
        .withColumn("in_core", is_near_pivot("embedding", "pivot"))
        .drop("pivot")
    )
    core_members = flagged_members.filter("in_core").select(
        "node", "component", "copies"
    )
    core_sizes = core_members.groupBy("component").agg(F.sum("copies").alias("n_core"))
    core_counts = lookup_join(core_members, core_sizes, ["component"]).select(
        "node", F.col("n_core") - F.col("copies")
    )
    tile_counts = (
        tile_non_core_pairs(
            flagged_members.drop("digest"), "component", F.lit(1), block_vectors
        )
        .repartition(shuffle_partitions(members.sparkSession), "component", "tile")
        .groupBy("component", "tile")
        .applyInArrow(
            lambda tile: _count_tile_neighbors(tile, threshold),
            "node bigint, n_near bigint",
        )
    )
    neighbor_counts = (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("n_near").alias("n_near"))
    )
    return flagged_members.join(neighbor_counts, "node").select(
        "digest", "n_near", "group_id"
    )


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists(vector, lambda value: value != 0)
    return F.when(is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))


def _build_nodes(hashed_vectors: DataFrame) -> DataFrame:
    """Return one row per distinct valid vector, with its minimum id and number of ``copies``."""
    return (
        hashed_vectors.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.any_value("embedding").alias("embedding"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_edges(
    nodes: DataFrame, passes: range, threshold: float, window: int
) -> DataFrame:
    """Run the passes in batches and return the distinct edges they find."""
    starts = range(0, len(passes), PASSES_PER_SHUFFLE)
    batches = (passes[start : start + PASSES_PER_SHUFFLE] for start in starts)
    edges = union_all(
        settle(_run_passes(nodes, batch, threshold, window)) for batch in batches
    )
    return edges.distinct()


def _compute_pairwise_cosines(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's left rows, its right rows, and the cosine similarity matrix between them."""
    unit_vectors, _ = normalize_vectors(tile["embedding"])
    is_left = tile["on_left"].to_numpy()
    return (
        tile.filter(is_left),
        tile.filter(~is_left),
        unit_vectors[is_left] @ unit_vectors[~is_left].T,
    )


def _find_candidates_in_radius(tile: pa.Table) -> pa.Table:
    pivots, candidates, cosines = _compute_pairwise_cosines(tile)
    component_ids = pivots["node"].to_numpy()
    min_cosines = pivots["reach"].to_numpy()
    # Skip a group's own members, and compare each pair of large groups in one direction only.
    is_external = candidates["home"].to_numpy() < component_ids[:, None]
    pivot_indices, candidate_indices = np.nonzero(
        is_external & (cosines >= min_cosines[:, None])
    )
    return pa.table(
        {
            "component": component_ids[pivot_indices],
            "node": candidates["node"].to_numpy()[candidate_indices],
        }
    )


def _find_edges_to_group(tile: pa.Table, threshold: float) -> pa.Table:
    _, candidates, cosines = _compute_pairwise_cosines(tile)
    matches = candidates.filter((cosines >= threshold).any(axis=0))
    return pa.table({"src": matches["node"], "dst": matches["component"]})


def _find_external_edges(
    nodes: DataFrame, large_groups: DataFrame, threshold: float, block_vectors: int
) -> DataFrame:
    """Find edges between each group in ``large_groups`` and its members' external neighbours.

    A neighbour's angle to the group's pivot is at most that of the furthest member plus the
    threshold angle. All nodes are filtered by this search radius, whose cosine is stored in
    ``reach``, and the remaining candidates are compared with every member.
    """

    @F.arrow_udf("double")
    def compute_angle(vectors: pa.Array, pivots: pa.Array) -> pa.Array:
        cosines = (normalize_vectors(vectors)[0] * normalize_vectors(pivots)[0]).sum(1)
        return pa.array(np.arccos(cosines.clip(-1, 1)))

    vectors = nodes.select("node", "embedding")
    dim = F.size("embedding").alias("size")
    members = vectors.join(large_groups, "node")
    pivots = members.filter(F.col("node") == F.col("component"))
    pivot_lookup = pivots.select("component", F.col("embedding").alias("pivot"))
    search_radius = F.least(F.max("angle") + math.acos(threshold), F.lit(math.pi))
    min_cosines = (
        lookup_join(members, pivot_lookup, ["component"])
        .select("component", compute_angle("embedding", "pivot").alias("angle"))
        .groupBy("component")
        .agg((F.cos(search_radius) - _RADIUS_TOLERANCE).alias("reach"))
    )
    pivot_bounds = settle(
        pivots.join(min_cosines, "component").select("node", "embedding", dim, "reach")
    )
    own_component = F.coalesce("component", F.lit(-1)).alias("home")
    all_nodes = vectors.join(large_groups, "node", "left").select(
        "node", "embedding", dim, own_component
    )
    pivot_tiles = tile_cross_join(pivot_bounds, all_nodes, "size", block_vectors)
    candidates = settle(
        pivot_tiles.applyInArrow(
            _find_candidates_in_radius, "component bigint, node bigint"
        )
    )
    member_tiles = tile_cross_join(
        members, candidates.join(vectors, "node"), "component", block_vectors
    )
    return settle(
        member_tiles.applyInArrow(
            lambda tile: _find_edges_to_group(tile, threshold), EDGE_SCHEMA
        )
    )


def _find_components(
    nodes: DataFrame,
    threshold: float,
    window: int,
    recall: float,
    passes: int | None,
    block_vectors: int,
) -> DataFrame:
    """Return ``(node, component)``, running extra passes if the vectors are densely clustered.

    The initial pass count assumes evenly distributed vectors. Groups that exceed the window size
    in those passes are matched exactly and excluded from the extra passes. Density is measured
    only on the vectors that the extra passes sort.
    """
    n_initial_passes = passes or estimate_required_passes(
        nodes.count(), threshold, window, recall
    )
    components = find_connected_components(
        _find_edges(nodes, range(n_initial_passes), threshold, window)
    )
    oversized = components.groupBy("component").count().filter(F.col("count") > window)
    large_groups, metrics = materialize_with_metrics(
        lookup_join(components, oversized.drop("count"), ["component"]),
        n_members=F.count("*"),
    )
    remaining_nodes = nodes.join(large_groups, "node", "anti")
    n_extra_passes = passes or estimate_passes_from_density(
        remaining_nodes, threshold, window, recall
    )
    edge_dfs = []
    if metrics["n_members"]:
        edge_dfs.append(
            _find_external_edges(nodes, large_groups, threshold, block_vectors)
        )
    else:
        # The initial passes count towards the total only if no large group saturated their windows.
        n_extra_passes -= n_initial_passes
    if n_extra_passes > 0:
        edge_dfs.append(
            _find_edges(
                remaining_nodes,
                range(n_initial_passes, n_initial_passes + n_extra_passes),
                threshold,
                window,
            )
        )
    if not edge_dfs:
        return components
    return find_connected_components(
        union_all([*edge_dfs, components.toDF("src", "dst")])
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    window: int = 256,
    recall: float = 0.99,
    passes: int | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Two rows match only if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the minimum id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Matching is exact for any group that has more than ``window`` distinct
    vectors after the initial passes. By default, the number of ``passes`` scales with the table
    size and the density of the remaining vectors (measured without sampling), so that on average
    even a pair exactly at the threshold is found with probability ``recall``.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and
    vectors of different dimensions never match. Duplicate rows match each other like any identical
    vectors. A row with a null id matches as usual, but ``component_id`` is null only if the group
    has no other id. Other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1 and window > 0):
        raise ValueError(
            "Threshold and recall must lie between 0 and 1, and the window above 0."
        )
    hashed_vectors = vectors.select(
        "vec_id", "embedding", _hash_vector(F.col("embedding")).alias("digest")
    )
    with working_tables(vectors.sparkSession) as stage_table:
        nodes = stage_table(_build_nodes(hashed_vectors))
        components = _find_components(
            nodes, threshold, window, recall, passes, block_vectors
        )
        groups = _summarize_groups(
            stage_table(nodes.join(components, "node")), threshold, block_vectors
        )
        node_stats = settle(nodes.drop("embedding").join(groups, "digest", "left"))
    n_links = F.coalesce("n_near", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    component_id = F.coalesce("group_id", "first_id", "vec_id")
    return lookup_join(
        hashed_vectors.drop("embedding"), node_stats, ["digest"], "left"
    ).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
