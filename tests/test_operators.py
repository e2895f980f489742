"""Tests for the ordering, set, versioning and audit operators on small tables."""

import pytest
from pyspark.sql import functions as F

from linernotes.operators import integrity
from linernotes.operators.cleaning import clean, cleaning_stages
from linernotes.operators.ordering import add_row_numbers, top_k
from linernotes.operators.sets import classify_overlap
from linernotes.operators.versions import latest_per_key, upsert
from linernotes.schemas.flat import ENTITIES
from linernotes.session import temporary_settings
from linernotes.sources.staged import StagedData
from tests.helpers import CLUSTER_LIKE_CONF, to_multiset, get_executed_plan


def test_add_row_numbers_is_consecutive_across_range_partitions(spark):
    df = spark.range(5_000).select(
        "id", F.nullif(F.hash("id") % 7, F.lit(0)).alias("key")
    )
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        numbered = add_row_numbers(df, ["key", F.desc("id")], "n")
    # One file per range partition, plus one for the partition offsets.
    assert len(numbered.inputFiles()) == 8 + 1
    sorted_rows = numbered.orderBy("key", F.desc("id")).collect()
    assert [row.n for row in sorted_rows] == list(range(1, 5_001))


def test_top_k_breaks_ties_deterministically_without_full_sort(spark):
    df = spark.range(100, numPartitions=5).selectExpr("99 - id AS id", "1 AS n")
    top_df = top_k(df, [F.desc("n")], 3)
    assert [row.id for row in top_df.collect()] == [0, 1, 2]
    assert "TakeOrderedAndProject" in get_executed_plan(top_df)


def test_classify_overlap_is_case_sensitive_and_never_matches_nulls(spark):
    left = spark.createDataFrame(
        [("a",), ("a",), ("b",), (None,), (None,)], "name string"
    )
    right = spark.createDataFrame([("a",), ("B",), (None,)], "other string")
    assert to_multiset(
        classify_overlap(left, right, ("left", "right", "both"), "side")
    ) == to_multiset(
        [("a", "both"), ("b", "left"), ("B", "right"), (None, "left"), (None, "right")]
    )


def test_upsert_replaces_whole_rows_and_ignores_stale_versions(spark):
    schema = "id bigint, version bigint, note string"
    stored = spark.createDataFrame(
        [(1, 5, "kept"), (2, 5, "old"), (3, None, "untouched")], schema
    )
    change_rows = [(1, 4, "late"), (1, None, "z"), (2, 6, None), (4, 1, "new")]
    changes = spark.createDataFrame(change_rows, schema)
    merged = upsert(stored, changes, ["id"], ["version"])
    assert to_multiset(merged) == to_multiset(
        [(1, 5, "kept"), (2, 6, None), (3, None, "untouched"), (4, 1, "new")]
    )
    assert to_multiset(merged) == to_multiset(
        latest_per_key(stored.union(changes), ["id"], ["version"])
    )


def test_count_ids_is_exact_across_bitmap_words_and_at_bigint_limits(spark):
    ids = [*range(-70, 130), 0, 63, 63, -64, 2**63 - 1, -(2**63), 2**32, None, None]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint")
    assert integrity.count_ids(df, "id").first() == (len(ids), len(set(ids)) - 1)
    assert integrity.count_ids(df.limit(0), "id").first() == (0, 0)


def test_audit_key_reports_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (None, None)], "a bigint, b bigint")
    assert integrity.audit_key(df, "a").first() == (3, 1, 1, 1, False)
    assert integrity.audit_key(df, "a", "b").first() == (3, 3, 2, 0, True)


def test_foreign_key_audit_separates_nulls_from_orphans_and_ignores_duplicate_parents(
    spark,
):
    tables = {
        "child": spark.createDataFrame([(1,), (2,), (None,)], "parent_id bigint"),
        "parent": spark.createDataFrame([(1,), (1,), (3,), (None,)], "id bigint"),
    }
    foreign_keys = [integrity.ForeignKey("child", "parent_id", "parent", "id")]
    assert integrity.audit_foreign_keys(tables, foreign_keys).first()[3:] == (3, 1, 1)
    assert integrity.unused_parent_values(tables, foreign_keys).collect() == [
        ("parent", 3)
    ]


@pytest.mark.parametrize("entity", ["artist", "event", "release"])
def test_clean_is_idempotent_and_matches_cleaning_stages(spark, awkward_dir, entity):
    staged = StagedData(spark, awkward_dir).raw(entity)
    schema = ENTITIES[entity].modeled_schema
    cleaned = clean(staged, schema)
    assert cleaned.count() == staged.count()
    assert to_multiset(cleaning_stages(staged, schema)["cast"]) == to_multiset(cleaned)
    assert to_multiset(clean(cleaned, schema)) == to_multiset(cleaned)
    assert "Exchange" not in get_executed_plan(cleaned)
