"""Artists are merged only on unambiguous name matches. All names are synthetic."""

import pytest

from linernotes.catalog.unified_artists import find_unique_candidates
from linernotes.errors import KeyViolationError
from linernotes.plans.reconciliation import build_unified_artists
from linernotes.session import temporary_settings
from tests.helpers import CLUSTER_LIKE_CONF, to_multiset, get_executed_plan
from tests.made_up_data import write_tables


def make_flat_artist(artist_id, name, sort_name=None):
    return {"artist_id": artist_id, "artist_name": name, "sort_name": sort_name}


def make_nested_artist(artist_id, name, real_name=None):
    fields = {"id": artist_id, "name": name, "realname": real_name}
    return {"doc_no": artist_id} | {
        field: {"val": value} for field, value in fields.items()
    }


def test_artists_merge_only_on_one_to_one_matches(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        flat_artist=[
            make_flat_artist(1, "Ada", "Reed"),
            make_flat_artist(2, "Bo"),
            make_flat_artist(3, None, "Lund"),
            make_flat_artist(4, ""),
        ],
        nested_artist=[
            make_nested_artist(2, "Reed", "Ada"),
            make_nested_artist(1, "Bo", "Lund"),
            make_nested_artist(4, ""),
        ],
    )
    assert to_multiset(
        build_unified_artists(spark, data_dir)["flat_id", "nested_id", "status"]
    ) == to_multiset(
        [
            (1, 2, "merged"),
            *((2, None, "ambiguous"), (3, None, "ambiguous"), (None, 1, "ambiguous")),
            *((4, None, "unmatched"), (None, 4, "unmatched")),
        ]
    )


def test_table_with_duplicate_artist_id_is_not_published(
    spark, awkward_dir, warehouse, tmp_path
):
    published_rows = to_multiset(
        build_unified_artists(spark, awkward_dir, warehouse.root)
    )
    duplicates_dir = write_tables(
        tmp_path, flat_artist=[make_flat_artist(1, "Ada"), make_flat_artist(1, "Bo")]
    )
    with pytest.raises(KeyViolationError, match="flat artist 1 has 2 rows"):
        build_unified_artists(spark, duplicates_dir, warehouse.root)
    assert to_multiset(warehouse.reporting.table("unified_artist")) == published_rows


def test_hot_key_triggers_skew_join_and_is_never_paired(spark):
    artists_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 'Unknown', string(id))", "string(NULL)"
    )
    candidates_df = find_unique_candidates(
        artists_df.toDF("flat_id", "artist_name", "sort_name"),
        artists_df.toDF("nested_id", "nested_name", "real_name"),
    )
    counts_df = candidates_df.selectExpr("count(*)", "count_if(partner = id)")
    # Identical names compress well, so AQE only detects the skew with enough shuffle partitions.
    with temporary_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert counts_df.collect() == [(180_000, 120_000)]
    assert "skew=true" in get_executed_plan(counts_df)
