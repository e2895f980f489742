"""Tests that approximate results stay within their error bounds."""

import math

from pyspark.sql import functions as F

from linernotes.catalog.summaries import length_quantiles
from linernotes.operators.sketches import estimate_cardinality, estimate_overlap
from linernotes.plans.audits import approx_key_cardinality
from linernotes.plans.plain_sql import inline_dependencies
from linernotes.plans.reconciliation import approx_source_overlap
from linernotes.plans.reports import approx_length_quantiles
from tests.helpers import run_sql

COMPARED_VALUES = {
    "artist": [("artist", "artist_name"), ("members", "realname.val")],
    "label": [("label", "label_name"), ("label_docs", "name.val")],
    "url": [("url", "link"), ("url_listings", "url")],
}


def get_column_values(data_dir, table, column):
    _, rows = run_sql(
        data_dir, inline_dependencies(f"-- with: {table}\nSELECT {column} FROM {table}")
    )
    return [value for (value,) in rows]


def test_key_cardinalities(spark, any_dir):
    estimates = approx_key_cardinality(spark, any_dir).collect()
    assert len(estimates) == 10
    for table, column, n_rows, n_null, estimate in estimates:
        values = get_column_values(any_dir, table, column)
        exact = len(set(values) - {None})
        assert (n_rows, n_null) == (len(values), values.count(None))
        assert abs(estimate - exact) <= 0.02 * exact


def test_source_overlap(spark, any_dir):
    estimates = approx_source_overlap(spark, any_dir).collect()
    assert len(estimates) == 3
    for subject, *estimated_sizes in estimates:
        sources = COMPARED_VALUES[subject]
        flat, nested = (
            set(get_column_values(any_dir, *source)) - {None} for source in sources
        )
        for estimate, exact in zip(
            estimated_sizes, (flat, nested, flat | nested, flat & nested)
        ):
            assert abs(estimate - len(exact)) <= 0.02 * len(exact)


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    id_str = F.col("id").cast("string")
    left = spark.range(900_000).select(id_str)
    right = spark.range(600_000, 10**6).select(id_str)
    assert (
        abs(estimate_cardinality(left, ["id"]).first().approx_distinct - 900_000)
        < 18_000
    )
    exact_sizes = (900_000, 400_000, 10**6, 300_000)
    for estimate, exact in zip(estimate_overlap(left, right).first(), exact_sizes):
        assert abs(estimate - exact) < 0.03 * exact


def assert_quantiles(row, lengths):
    assert row.n_recordings == len(lengths)
    for quantile, estimate in zip((0.5, 0.9, 0.99), (row.p50, row.p90, row.p99)):
        min_rank = max(math.floor((quantile - 0.001) * len(lengths)), 1)
        assert (
            estimate
            in lengths[min_rank - 1 : math.ceil((quantile + 0.001) * len(lengths)) + 1]
        )


def test_length_quantiles(spark, any_dir):
    sql = """-- with: recording, artist
        SELECT area_id, list(length ORDER BY length) FROM recording JOIN artist USING (artist_id)
        WHERE length IS NOT NULL AND area_id IS NOT NULL GROUP BY area_id"""
    lengths_by_area = dict(run_sql(any_dir, inline_dependencies(sql))[1])
    estimates = approx_length_quantiles(spark, any_dir).collect()
    assert sorted(row.area_id for row in estimates) == sorted(lengths_by_area)
    for row in estimates:
        assert_quantiles(row, lengths_by_area[row.area_id])


def test_length_quantiles_for_large_area_merge_across_partitions(spark):
    recording = spark.range(300_000, numPartitions=12).selectExpr(
        "id % 3 artist_id", "id length"
    )
    artist = spark.range(3).selectExpr("id artist_id", "1L area_id")
    assert_quantiles(length_quantiles(recording, artist).first(), range(300_000))
