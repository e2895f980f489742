"""Traverse parent-child hierarchies by pointer doubling.

The input has one row per ``node``, with a ``parent`` that is null or also a node; cycles are
allowed. Each iteration doubles the distance a pointer spans, so depth d takes about log2(d)
iterations. Only unresolved nodes are processed, and the transitive closure is never built.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.sets import union_all
from linernotes.storage.scratch import materialize, materialize_measured

# Maximum number of a cycle's nodes in one window partition.
SEGMENT_NODES = 65_536


def find_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)``; root and depth are null for nodes on or below a cycle."""
    paths = edges.select(
        "node",
        F.coalesce("parent", "node").alias("ahead"),
        F.isnotnull("parent").cast("long").alias("depth"),
        F.isnull("parent").alias("arrived"),
    )
    resolved = [paths.filter("arrived")]
    while True:
        pending = paths.filter(~F.col("arrived"))
        ancestors = union_all([*resolved, pending]).toDF(
            "ahead", "further", "more_depth", "arrived"
        )
        doubled = pending.drop("arrived").join(ancestors, "ahead")
        paths, metrics = materialize_measured(
            doubled.select(
                "node",
                F.col("further").alias("ahead"),
                (F.col("depth") + F.col("more_depth")).alias("depth"),
                "arrived",
            ),
            n_walks=F.count("*"),
            n_arrived=F.count_if("arrived"),
        )
        resolved.append(paths.filter("arrived"))
        # Depths are contiguous, so if no path reaches a root in this iteration, none will later.
        if metrics["n_arrived"] in (0, metrics["n_walks"]):
            break
    rooted = union_all(resolved).select("node", F.col("ahead").alias("root"), "depth")
    rootless = paths.filter(~F.col("arrived")).select("node")
    return rooted.unionByName(rootless, allowMissingColumns=True)


def _pointer_doubling_step(state: DataFrame, span: int) -> DataFrame:
    """Extend each node's state from distances below ``span`` to distances below ``2 * span``.

    For descendants, a node tracks its subtree's ``size`` and ``height``, and ``fed`` marks whether
    it received those of nodes exactly ``span`` levels below. For ancestors, it tracks the pointer
    ``ahead`` and the ``lowest`` id on the path to it, which eventually identifies a cycle.
    """
    ancestor_state = state.select(
        F.col("node").alias("ahead"),
        F.struct("ahead", "lowest", "to_lowest").alias("above"),
    )
    descendant_stats = (
        state.filter(F.isnotnull("ahead")).groupBy(F.col("ahead").alias("node"))
        # Sizes on a cycle are recounted on each traversal and may overflow; they are never used.
        .agg(
            F.try_sum("size").alias("size_below"), F.max("height").alias("height_below")
        )
    )
    with_ancestor = state.filter(F.isnotnull("ahead")).join(ancestor_state, "ahead")
    without_ancestor = state.filter(F.isnull("ahead"))
    has_new_min = F.col("above.lowest") < F.col("lowest")
    return (
        with_ancestor.unionByName(without_ancestor, allowMissingColumns=True)
        .join(descendant_stats, "node", "left")
        .select(
            "node",
            "parent",
            F.col("above.ahead").alias("ahead"),
            F.try_add("size", F.coalesce("size_below", F.lit(0))).alias("size"),
            F.greatest("height", F.col("height_below") + span).alias("height"),
            F.least("lowest", "above.lowest").alias("lowest"),
            F.when(has_new_min, F.col("above.to_lowest") + span)
            .otherwise(F.col("to_lowest"))
            .alias("to_lowest"),
            F.isnotnull("height_below").alias("fed"),
            has_new_min.alias("lowered"),
        )
    )


def _measure_subtrees(edges: DataFrame) -> DataFrame:
    """Return each node's ``on_cycle`` flag, with its cycle position if set, else subtree stats."""
    state = edges.select(
        "node",
        "parent",
        F.col("parent").alias("ahead"),
        F.lit(1).cast("long").alias("size"),
        F.lit(0).cast("long").alias("height"),
        F.col("node").alias("lowest"),
        F.lit(0).cast("long").alias("to_lowest"),
    )
    is_active = F.col("fed") | F.isnotnull("ahead")
    resolved, prev_n_fed = [], None
    for iteration in count():
        state, metrics = materialize_measured(
            _pointer_doubling_step(state, 2**iteration),
            n_fed=F.count_if("fed"),
            n_lowered=F.count_if(F.col("fed") & F.col("lowered")),
        )
        # The set of ``fed`` nodes never grows; once it converges, only cycle nodes remain.
        if metrics["n_fed"] in (0, prev_n_fed) and not metrics["n_lowered"]:
            return union_all([*resolved, state]).withColumnRenamed("fed", "on_cycle")
        prev_n_fed = metrics["n_fed"]
        resolved.append(state.filter(~is_active))
        state = state.filter(is_active)


def _measure_cycles(cycle_nodes: DataFrame) -> DataFrame:
    """Compute each cycle node's ``size`` and ``height`` over all nodes that can reach it.

    On input these cover only the tree rooted at the node. The farthest descendant is in the tree
    that extends furthest from the cycle's lowest node, after adding one cycle length for trees
    between the node and the lowest one. That running maximum is computed per segment, then across
    segments.
    """
    cycle_nodes = cycle_nodes.withColumns(
        {
            "segment": F.floor(F.col("to_lowest") / SEGMENT_NODES),
            "reach": F.col("to_lowest") + F.col("height"),
        }
    )
    cycle_window = Window.partitionBy("lowest")
    preceding_segments = cycle_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_nodes = (
        Window.partitionBy("lowest", "segment")
        .orderBy("to_lowest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_stats = cycle_nodes.groupBy("lowest", "segment").agg(
        F.sum(F.count("*")).over(cycle_window).alias("lap"),
        F.sum(F.sum("size")).over(cycle_window).alias("total_size"),
        F.max(F.max("reach")).over(cycle_window).alias("best_reach"),
        F.max(F.max("reach")).over(preceding_segments).alias("earlier_reach"),
    )
    wrapped_reach = F.greatest(
        "earlier_reach", F.max("reach").over(preceding_nodes)
    ) + F.col("lap")
    return cycle_nodes.join(segment_stats, ["lowest", "segment"]).select(
        "node",
        "n_children",
        F.col("total_size").alias("size"),
        (F.greatest("best_reach", wrapped_reach) - F.col("to_lowest")).alias("height"),
    )


def count_descendants(edges: DataFrame) -> DataFrame:
    """Return ``(node, n_children, n_descendants, n_levels)``. No node is its own descendant."""
    nodes = _measure_subtrees(edges)
    is_tree_node = ~F.col("on_cycle")
    child_stats = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count_if(F.col("node") != F.col("parent")).alias("n_children"),
        F.sum(F.when(is_tree_node, F.col("size"))).alias("size_below"),
        F.max(F.when(is_tree_node, F.col("height") + 1)).alias("height"),
    )
    subtrees = materialize(
        nodes.select("node", "on_cycle", "lowest", "to_lowest")
        .join(child_stats, "node", "left")
        .fillna(0, ["n_children", "size_below", "height"])
        .withColumn("size", F.col("size_below") + 1)
    )
    tree_nodes = subtrees.filter(is_tree_node).select(
        "node", "n_children", "size", "height"
    )
    return tree_nodes.union(_measure_cycles(subtrees.filter("on_cycle"))).select(
        "node",
        "n_children",
        (F.col("size") - 1).alias("n_descendants"),
        F.col("height").alias("n_levels"),
    )
