"""Mine frequent itemsets level by level (Apriori-style) for URLs that are too long for FP-growth.

FP-growth enumerates frequent itemsets of every size, which is intractable for even one long, often
repeated URL. Here an itemset is extended by a token only while it can still yield a useful rule.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.staging import settle, materialize_with_metrics
from linernotes.operators.joins import fanout_join, lookup_join
from linernotes.operators.sets import union_all

VERDICTS = ("allow", "block")


def leave_one_out_subsets(tokens: Column) -> Column:
    """Return the subsets that omit exactly one of the distinct tokens, preserving token order."""
    return F.transform(tokens, lambda token: F.array_remove(tokens, token))


def _prune_redundant_itemsets(
    itemset_counts: DataFrame, mixed_itemsets: DataFrame
) -> DataFrame:
    """Keep itemsets whose leave-one-out subsets all have mixed verdicts and higher support.

    The subset that omits an itemset's only surplus token is not counted here, so it is exempt.
    """
    subsets = itemset_counts.withColumn(
        "part", F.explode(leave_one_out_subsets(F.col("tokens")))
    )
    supports = mixed_itemsets.select(
        F.col("tokens").alias("part"), F.col("before").alias("n_wider")
    )
    return (
        lookup_join(subsets, supports, ["part"])
        .filter(F.col("n_wider") > F.col("allow") + F.col("block"))
        .groupBy(*itemset_counts.columns)
        .count()
        .filter(
            F.col("count") == F.size("tokens") - (F.col("n_surplus") == 1).cast("int")
        )
        .drop("count")
    )


def _count_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, with their example counts per verdict.

    An itemset is pruned if removing a token leaves its support unchanged, and is not extended if
    all its examples share a verdict: in both cases a shorter rule is equivalent. Surplus tokens
    come first in a basket, so every itemset that contains one starts with one.
    """
    allow, block = (F.col(verdict) for verdict in VERDICTS)
    is_frequent = F.greatest(allow, block) >= min_count
    is_mixed = F.least(allow, block) > 0
    reduces_support = ~F.col("before").eqNullSafe(allow + block)
    indexed_tokens = F.posexplode(F.concat("surplus", "usual")).alias("at", "token")
    is_surplus = (F.col("at") < F.size("surplus")).alias("is_surplus")
    items = baskets.select("*", indexed_tokens).select(
        "basket", "at", "token", is_surplus
    )
    candidates = baskets.select(
        "basket", *VERDICTS, F.posexplode("surplus").alias("last", "token")
    )
    candidates = candidates.withColumns(
        {
            "tokens": F.array("token"),
            "n_surplus": F.lit(1),
            "before": F.lit(None).cast("long"),
        }
    )
    mixed_itemsets = None
    while True:
        frequent_itemsets = (
            candidates.groupBy("tokens", "n_surplus", "before")
            .agg(*(F.sum(verdict).alias(verdict) for verdict in VERDICTS))
            .filter(is_frequent & reduces_support)
        )
        if mixed_itemsets is not None:
            frequent_itemsets = _prune_redundant_itemsets(
                frequent_itemsets, mixed_itemsets
            )
        counts, metrics = materialize_with_metrics(
            frequent_itemsets, n_mixed=F.count_if(is_mixed)
        )
        yield counts
        if not metrics["n_mixed"]:
            return
        mixed_itemsets = counts.filter(is_mixed).select(
            "tokens", (allow + block).alias("before")
        )
        prefixes = settle(
            lookup_join(candidates.drop("token", "before"), mixed_itemsets, ["tokens"])
        )
        candidates = (
            fanout_join(prefixes, items, ["basket"])
            .filter(F.col("at") > F.col("last"))
            .withColumns(
                {
                    "tokens": F.array_append("tokens", F.col("token")),
                    "last": F.col("at"),
                }
            )
            .withColumn(
                "n_surplus", F.col("n_surplus") + F.col("is_surplus").cast("int")
            )
            .drop("at", "is_surplus")
        )


def mine_surplus_rules(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``(tokens, verdict, confidence, count)`` for frequent rules with a ``surplus`` token.

    ``baskets`` holds each example's ``verdict`` and its sorted ``usual`` and ``surplus`` tokens.
    Identical baskets are aggregated first, so duplicate URLs add no mining cost.
    """
    distinct_baskets = settle(
        baskets.filter(F.size("surplus") > 0)
        .groupBy("surplus", "usual")
        .agg(
            *(
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in VERDICTS
            )
        )
        .withColumn("basket", F.monotonically_increasing_id())
    )
    return (
        union_all(_count_frequent_itemsets(distinct_baskets, min_count))
        .withColumn("n_fitting", F.col("allow") + F.col("block"))
        .unpivot(["tokens", "n_fitting"], list(VERDICTS), "verdict", "count")
        .filter(F.col("count") >= min_count)
        .withColumn("confidence", F.col("count") / F.col("n_fitting"))
        .select("tokens", "verdict", "confidence", "count")
    )
