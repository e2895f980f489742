"""Mine association rules from labelled URLs with FP-growth, and match them by inverted index."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.llm.staging import settle, materialize_with_metrics
from linernotes.llm.url_combinations import (
    VERDICTS,
    leave_one_out_subsets,
    mine_surplus_rules,
)
from linernotes.operators.joins import lookup_join
from linernotes.session import shuffle_partitions

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


def url_part(url: Column, group: int) -> Column:
    """Extract a URL's host (1), path (2) or remainder (3); empty if it is null or lacks ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Tokenize a URL into distinct lowercase words, each formatted as ``part:word``."""

    def tokenize(group: int, part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(url_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    )


@dataclass(frozen=True)
class TokenRule:
    """An association rule that predicts ``verdict`` for URLs containing all ``tokens``.

    ``confidence`` is the fraction of matching labelled examples that had this verdict.
    """

    tokens: tuple[str, ...]
    verdict: str
    confidence: float
    support: float

    @property
    def precedence(self) -> tuple:
        """Sort key, best rule first: highest confidence, highest support, then fewest tokens."""
        return -self.confidence, -self.support, len(self.tokens), self.tokens


def _build_baskets(
    examples: DataFrame, min_count: int, basket_tokens: int
) -> DataFrame:
    """Return each example's verdict and frequent tokens, split into ``usual`` and ``surplus``.

    A token is surplus in every basket if, in any URL, it falls outside the ``basket_tokens`` most
    frequent tokens.
    """
    tokens = examples.select("example", F.explode("tokens").alias("token"))
    frequent_tokens = (
        tokens.groupBy("token").count().filter(F.col("count") >= min_count)
    )
    rank = F.row_number().over(
        Window.partitionBy("example").orderBy(F.desc("count"), "token")
    )
    items = settle(
        lookup_join(tokens, frequent_tokens, ["token"]).withColumn("place", rank)
    )
    surplus_flags = items.groupBy("token").agg(
        (F.max("place") > basket_tokens).alias("is_surplus")
    )

    def collect_tokens(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("token"))))

    is_surplus = F.col("is_surplus")
    return (
        examples.join(lookup_join(items, surplus_flags, ["token"]), "example", "left")
        .groupBy("example", "verdict")
        .agg(
            collect_tokens(~is_surplus).alias("usual"),
            collect_tokens(is_surplus).alias("surplus"),
        )
    )


def _mine_usual_rules(
    baskets: DataFrame, min_support: float, min_confidence: float
) -> DataFrame:
    """Return ``(tokens, verdict, confidence, support)`` for rules with only ``usual`` tokens."""
    fp_growth = FPGrowth(
        minSupport=min_support,
        minConfidence=min_confidence,
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    model = fp_growth.fit(
        baskets.select(F.array_append("usual", F.col("verdict")).alias("items"))
    )
    tokens = F.col("antecedent").alias("tokens")
    verdict = F.col("consequent")[0].alias("verdict")
    rules = model.associationRules.select(tokens, verdict, "confidence", "support")
    return rules.filter(F.col("verdict").isin(*VERDICTS))


def _proper_subsets(tokens: Column) -> Column:
    """Return every proper subset of the tokens, preserving token order."""

    def extend_subsets(acc: Column, token: Column) -> Column:
        return F.concat(
            acc, F.transform(acc, lambda subset: F.array_append(subset, token))
        )

    subsets = F.aggregate(
        tokens, F.array(F.array()).cast("array<array<string>>"), extend_subsets
    )
    return F.filter(subsets, lambda subset: F.size(subset) < F.size(tokens))


def _drop_redundant_rules(rules: DataFrame, subsets: Column) -> DataFrame:
    """Drop each rule that one of its ``subsets`` implies with at least the same confidence."""
    baselines = rules.select(
        F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("bar")
    )
    joined = lookup_join(
        rules.withColumn("part", F.explode(subsets)), baselines, ["part", "verdict"]
    )
    redundant = joined.filter(F.col("bar") >= F.col("confidence")).select(
        "tokens", "verdict"
    )
    return rules.join(redundant, ["tokens", "verdict"], "anti")


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_examples: int = 20,
    min_confidence: float = 0.9,
    basket_tokens: int = 12,
    max_rules: int = 500_000,
) -> list[TokenRule]:
    """Mine rules of any length from ``url`` and ``verdict`` rows, sorted by precedence.

    A rule must hold for at least a ``min_support`` fraction of rows and ``min_examples`` rows.
    Support and confidence are exact over all tokens of all rows. FP-growth's cost doubles with each
    token in a basket, so it receives at most ``basket_tokens`` tokens per URL, and itemsets with
    any other token are counted by :mod:`linernotes.llm.url_combinations`; this setting does not
    affect the result. A rule is pruned if a subset of its tokens gives the same verdict with at
    least the same confidence. The remaining rules are collected to the driver, so ``ValueError`` is
    raised if there are more than ``max_rules``.

    Rows whose verdict is neither ``allow`` nor ``block`` are ignored, duplicate rows each count,
    and a null URL has no tokens. Returns an empty list if there are too few rows.
    """
    examples, input_metrics = materialize_with_metrics(
        labelled_urls.filter(F.col("verdict").isin(*VERDICTS))
        .select("verdict", url_tokens(F.col("url")).alias("tokens"))
        .withColumn("example", F.monotonically_increasing_id()),
        n_examples=F.count("*"),
    )
    min_count = max(
        min_examples, math.ceil(min_support * input_metrics["n_examples"]), 1
    )
    if input_metrics["n_examples"] < min_count:
        return []
    baskets, metrics = materialize_with_metrics(
        _build_baskets(examples, min_count, basket_tokens),
        n_surplus=F.sum(F.size("surplus")),
    )
    # Subtract 0.5 because FP-growth rounds up when converting the support fraction back to a count.
    rules_df = _mine_usual_rules(
        baskets, (min_count - 0.5) / input_metrics["n_examples"], min_confidence
    )
    if metrics["n_surplus"]:
        surplus_rules = mine_surplus_rules(baskets, min_count)
        support = F.col("count") / input_metrics["n_examples"]
        rules_df = rules_df.unionByName(
            surplus_rules.withColumn("support", support).drop("count")
        )
    confident_rules = rules_df.filter(F.col("confidence") >= min_confidence)
    rules_df = settle(confident_rules.withColumn("tokens", F.sort_array("tokens")))
    # A rule has exponentially many subsets, so prune with the cheap leave-one-out check first.
    rules_df = settle(
        _drop_redundant_rules(rules_df, leave_one_out_subsets(F.col("tokens")))
    )
    rules_df, metrics = materialize_with_metrics(
        _drop_redundant_rules(rules_df, _proper_subsets(F.col("tokens"))),
        n_rules=F.count("*"),
    )
    if metrics["n_rules"] > max_rules:
        raise ValueError(
            f"Found {metrics['n_rules']} rules; raise min_support or max_rules."
        )
    rules = [TokenRule(tuple(tokens), *rest) for tokens, *rest in rules_df.collect()]
    return sorted(rules, key=lambda rule: rule.precedence)


class RuleIndex:
    """An inverted index that keys each rule by its least frequent token across all rules."""

    def __init__(self, rules: Sequence[TokenRule]):
        token_counts = Counter(token for rule in rules for token in rule.tokens)
        self._postings: dict[str, list[TokenRule]] = defaultdict(list)
        for rule in rules:
            self._postings[min(rule.tokens, key=token_counts.__getitem__)].append(rule)

    def best(self, tokens: Iterable[str]) -> TokenRule | None:
        """Return the highest-precedence rule whose tokens are all in ``tokens``, if any."""
        token_set = set(tokens)
        candidates = (
            rule for token in token_set for rule in self._postings.get(token, ())
        )
        matches = (rule for rule in candidates if token_set.issuperset(rule.tokens))
        return min(matches, key=lambda rule: rule.precedence, default=None)
