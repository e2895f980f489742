"""Sort vectors by random-projection sign bits and estimate the number of passes required."""

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.ragged import pack_lists, unpack_lists
from linernotes.operators.ordering import add_row_numbers

KEY_BITS = 63

# Passes used to estimate vector density.
_TRIAL_PASSES = range(6)

# Keys are skewed, so assume a pair must share this many extra bits to fall in the same window.
_SPARE_BITS = 2


def _bit_collision_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine similarity share a sign bit."""
    return 1 - math.acos(cosine) / math.pi


def estimate_required_passes(
    n_vectors: int, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find an isolated pair at the threshold with target ``recall``.

    Unlike :func:`estimate_passes_from_density`, this assumes all other vectors are near-orthogonal.
    """
    prefix_bits = max(math.log2(max(n_vectors, 1) / window), 0) + _SPARE_BITS
    collision_prob = _bit_collision_probability(threshold) ** prefix_bits
    return math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 unit vectors, zero-padded to equal length, and their original dimensions."""
    values, offsets = unpack_lists(pa.chunked_array(vectors).combine_chunks())
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(sizes.max()) < sizes[:, None]] = values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), sizes


def _compute_sort_keys(vectors: pa.Array, passes: range) -> pa.Array:
    normalized, _ = normalize_vectors(vectors)
    bit_weights = 1 << np.arange(KEY_BITS)[::-1]
    planes = (
        np.random.default_rng(n).standard_normal((normalized.shape[1], KEY_BITS))
        for n in passes
    )
    keys = np.stack(
        [(normalized @ normals > 0) @ bit_weights for normals in planes], axis=1
    )
    return pack_lists(keys.ravel(), np.arange(len(normalized) + 1) * len(passes))


def rank_nodes_per_pass(nodes: DataFrame, passes: range) -> DataFrame:
    """Return the vector ``size``, sort ``key`` and consecutive ``rank`` per node and pass."""

    @F.arrow_udf("array<bigint>")
    def sort_keys(vectors: pa.Array) -> pa.Array:
        return _compute_sort_keys(vectors, passes)

    size = F.size("embedding").alias("size")
    keys = sort_keys("embedding")
    keyed_nodes = nodes.select(
        "node", "digest", size, F.posexplode(keys).alias("pass", "key")
    )
    return add_row_numbers(keyed_nodes, ["pass", "size", "key", "digest"], "rank")


def _compute_required_prefix_bits(
    nodes: DataFrame, bit_prob: float, window: int
) -> DataFrame:
    """Compute the key prefix ``bits`` a neighbour must share to fall within each node's window.

    For one pass, this is one more than the longest prefix shared with the node at either end of
    the window. Passes are combined by averaging their collision probabilities.
    """
    start = F.explode(F.array(F.col("rank") - window, "rank")).alias("start")
    spans = (
        rank_nodes_per_pass(nodes, _TRIAL_PASSES)
        .select("pass", "size", "node", "key", start)
        .groupBy("pass", "size", "start")
        .agg(F.collect_list("node").alias("ends"), F.bit_xor("key").alias("differing"))
    )
    common_prefix_bits = KEY_BITS - F.length(F.bin("differing"))
    required_bits = F.when(F.size("ends") == 2, common_prefix_bits + 1).otherwise(0)
    return (
        spans.select(
            "pass", required_bits.alias("bits"), F.explode("ends").alias("node")
        )
        .repartition("node")
        .groupBy("node", "pass")
        .agg(F.max("bits").alias("bits"))
        .groupBy("node")
        .agg(F.log(bit_prob, F.avg(F.pow(bit_prob, "bits"))).alias("bits"))
    )


def estimate_passes_from_density(
    nodes: DataFrame, threshold: float, window: int, recall: float
) -> int:
    """Estimate the passes for a ``recall`` fraction of nodes to find a neighbour at the threshold.

    Keys in dense clusters share long prefixes, so a window covers a smaller angular distance.
    Only keys are sorted, and the driver collects a histogram of at most ten rows per key bit.
    """
    bit_prob = _bit_collision_probability(threshold)
    histogram = (
        _compute_required_prefix_bits(nodes, bit_prob, window)
        .groupBy(F.round("bits", 1))
        .count()
    )
    bits, counts = np.array(sorted(histogram.collect())).reshape(-1, 2).T

    def meets_recall_target(n_passes: int) -> bool:
        return counts @ (1 - bit_prob**bits) ** n_passes <= (1 - recall) * counts.sum()

    return bisect_left(range(2**31), True, key=meets_recall_target)
