"""An exact Jaccard similarity join using prefix filtering.

With each set's tokens sorted by ascending frequency, two similar sets must share two tokens in
their prefixes (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). Sets are therefore
joined on pairs of rare tokens, which are far more selective than single tokens from a small
vocabulary. Within the join, a 64-bit bitmap per set prunes nearly all false positives (Sandes,
Teodoro and Melo, "Bitmap filter", 2020). The remaining candidates are verified, and there are no
false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.arrays import with_pushdown_barrier
from linernotes.functions.bits import bitmap_bit_mask
from linernotes.functions.text import jaccard_similarity
from linernotes.operators.joins import fanout_join
from linernotes.operators.sets import union_with_source
from linernotes.storage.scratch import materialize

# Number of most frequent tokens whose counts are broadcast (16 bytes each). All other tokens are
# treated as equally rare; any consistent token ordering gives the same result.
RANKED_TOKENS = 200_000

# Sets larger than this are joined on single tokens, because token pairs grow quadratically.
LARGE_SET = 64


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Return ``(side, id, tokens, bits)`` with tokens hashed and sorted by ascending frequency.

    Each token flips one bit in ``bits``, so the Hamming distance between two bitmaps is a lower
    bound on the number of tokens in which the sets differ.
    """
    tokens = sets.select("side", "id", F.explode("tokens").alias("token"))
    tokens = tokens.withColumn("token", F.xxhash64("token"))
    top_tokens = (
        tokens.groupBy("token")
        .count()
        .orderBy(F.desc("count"), "token")
        .limit(RANKED_TOKENS)
    )
    return (
        tokens.join(F.broadcast(top_tokens), "token", "left")
        .groupBy("side", "id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "token")))["token"].alias(
                "tokens"
            ),
            F.bit_xor(bitmap_bit_mask("token")).alias("bits"),
        )
    )


def _generate_signatures(sorted_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and ``signature``; ``reach`` is its positional overlap upper bound."""
    size = F.size("tokens").cast("long")
    min_overlap = F.ceil(size * threshold.numerator / threshold.denominator)

    def get_prefix(n_shared: int) -> Column:
        return F.slice("tokens", 1, (size - min_overlap + n_shared).cast("int"))

    def select_signatures(
        rows: DataFrame, signature: Column, n_shared: int
    ) -> DataFrame:
        max_overlap = n_shared + size - F.col("position") - 1
        signatures = rows.withColumns(
            {"signature": signature, "size": size, "reach": max_overlap}
        )
        return signatures.select("side", "signature", "id", "bits", "size", "reach")

    token_pairs = (
        sorted_sets.filter(min_overlap <= LARGE_SET)
        .select("*", F.posexplode(get_prefix(2)).alias("position", "token"))
        .withColumn("earlier", F.explode(F.slice("tokens", 1, F.col("position"))))
    )
    single_tokens = sorted_sets.filter((size > LARGE_SET) | (min_overlap < 2)).select(
        "*", F.posexplode(get_prefix(1)).alias("position", "token")
    )
    return select_signatures(token_pairs, F.xxhash64("earlier", "token"), 2).union(
        select_signatures(single_tokens, F.col("token"), 1)
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Return whether two sets with the given overlap meet the threshold, using exact arithmetic."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _apply_index_prefix_filter(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Rehash signatures so that two match only if at least one is in its set's index prefix.

    A signature past that prefix allows too little overlap to match a set of equal size, so only
    the larger set of a pair can use it. Such signatures consist of frequent tokens: without this
    filter, all names that share a long stem would be compared with each other.
    """
    in_index_prefix = _meets_threshold(F.col("reach"), 2 * F.col("size"), threshold)
    left_buckets = F.when(in_index_prefix, F.lit([0])).otherwise(F.lit([1]))
    right_buckets = F.when(in_index_prefix, F.lit([0, 1])).otherwise(F.lit([0]))
    buckets = F.when(F.col("side") == "left", left_buckets).otherwise(right_buckets)
    bucketed_df = signatures.withColumn("lane", F.explode(buckets))
    return bucketed_df.withColumn("signature", F.xxhash64("signature", "lane")).drop(
        "lane"
    )


def _select_side(rows: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Select one side's rows, prefixing every column except ``join_keys`` with the side's name."""
    value_columns = [name for name in rows.columns if name not in ("side", *join_keys)]
    prefixed_columns = (F.col(name).alias(f"{side}_{name}") for name in value_columns)
    return rows.filter(F.col("side") == side).select(*join_keys, *prefixed_columns)


def _can_meet_threshold(threshold: Fraction) -> Column:
    """Return whether a candidate pair's overlap upper bound meets the threshold."""
    total_size = F.col("left_size") + F.col("right_size")
    hamming_distance = F.bit_count(F.col("left_bits").bitwiseXOR(F.col("right_bits")))
    max_overlap = F.least(
        "left_reach", "right_reach", F.shiftright(total_size - hamming_distance, 1)
    )
    return _meets_threshold(max_overlap, total_size, threshold)


def jaccard_join(left: DataFrame, right: DataFrame, threshold: float) -> DataFrame:
    """Return ``(left_item, right_item, similarity)`` for all pairs at or above the threshold.

    Both inputs are ``(item, tokens)``, where ``tokens`` is an array without duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    exact_threshold = Fraction(str(threshold))
    sets = materialize(
        union_with_source({"left": left, "right": right}, "side")
        .toDF("side", "item", "tokens")
        .withColumn("id", F.monotonically_increasing_id())
    )
    sorted_sets = materialize(_sort_tokens_by_frequency(sets))
    signatures = _apply_index_prefix_filter(
        _generate_signatures(sorted_sets, exact_threshold), exact_threshold
    )
    candidates = (
        fanout_join(
            _select_side(signatures, "left", "signature"),
            _select_side(signatures, "right", "signature"),
            ["signature"],
        )
        .filter(_can_meet_threshold(exact_threshold))
        .select("left_id", "right_id")
        .distinct()
    )
    similarity = jaccard_similarity(F.col("left_tokens"), F.col("right_tokens"))
    return (
        candidates.join(_select_side(sets, "left"), "left_id")
        .join(_select_side(sets, "right"), "right_id")
        .withColumn("similarity", with_pushdown_barrier(similarity))
        .filter(F.col("similarity") >= threshold)
        .select("left_item", "right_item", "similarity")
    )
