"""Tests that skew-aware joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from linernotes.operators import joins
from linernotes.session import temporary_settings
from tests.helpers import (
    CLUSTER_LIKE_CONF,
    to_multiset,
    get_executed_plan,
    largest_task_share,
)


def create_skewed_df(spark, n_rows, value_column):
    """Create a DataFrame where a third of the keys are 0 and a tenth of the rest are null."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 10 != 1, row_id)
    return spark.range(n_rows, numPartitions=8).select(
        key.alias("key"), row_id.alias(value_column)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_tiled_keys", [0, 50])
def test_fanout_join_matches_plain_join_with_and_without_tiling(
    spark, monkeypatch, how, max_tiled_keys
):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_TILED_KEYS", max_tiled_keys)
    left = create_skewed_df(spark, 120, "a")
    right = create_skewed_df(spark, 60, "b")
    left = left.union(left)
    assert to_multiset(joins.fanout_join(left, right, ["key"], how)) == to_multiset(
        left.join(right, "key", how)
    )


def test_fanout_join_distributes_hot_key_across_tasks(spark):
    left = create_skewed_df(spark, 12_000, "a")
    right = create_skewed_df(spark, 12_000, "b")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert largest_task_share(left.join(right, "key")) > 0.99
        assert largest_task_share(joins.fanout_join(left, right, ["key"])) < 0.3


def test_fanout_join_distributes_one_sided_hot_key(spark):
    left = create_skewed_df(spark, 30_000, "a")
    right = create_skewed_df(spark, 9, "b").filter("key > 0")
    assert largest_task_share(joins.fanout_join(left, right, ["key"], "left")) < 0.25


def test_fanout_join_distributes_null_keys(spark):
    left = spark.range(8_000).select(F.lit(None).cast("long").alias("key"), "id")
    assert (
        largest_task_share(
            joins.fanout_join(left, create_skewed_df(spark, 9, "b"), ["key"], "left")
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_allows_aqe_skew_optimization(spark, how):
    skewed_df = create_skewed_df(spark, 30_000, "a")
    counts_df = create_skewed_df(spark, 300, "b").groupBy("key").count()
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        plain_df = skewed_df.join(counts_df, "key", how)
        optimized_df = joins.lookup_join(skewed_df, counts_df, ["key"], how)
        assert to_multiset(optimized_df) == to_multiset(plain_df)
    assert "skew=true" in get_executed_plan(optimized_df)
    assert "skew=true" not in get_executed_plan(plain_df)


def test_any_key_join_matches_join_with_or_condition(spark):
    names = [None, "a", "b"]
    left = spark.createDataFrame([(name,) for name in names * 2], "wanted string")
    name_pairs = [(first, second) for first in names for second in names]
    right = spark.createDataFrame(name_pairs, "one string, other string")
    join_condition = (left.wanted == right.one) | (left.wanted == right.other)
    joined_df = joins.any_key_join(left, right, "wanted", ["one", "other"])
    assert to_multiset(joined_df) == to_multiset(left.join(right, join_condition))


@pytest.mark.parametrize(
    ("excluded", "kept"),
    [([], [None, 1, 2, 2]), ([1, 1], [2, 2]), ([1, None], []), ([None], [])],
)
def test_not_in_follows_three_valued_logic(spark, excluded, kept):
    def create_df(values):
        return spark.createDataFrame([(value,) for value in values], "key bigint")

    assert to_multiset(
        joins.not_in(create_df([None, 1, 2, 2]), create_df(excluded), "key")
    ) == to_multiset(create_df(kept))
