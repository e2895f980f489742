"""Tests that incremental deliveries update tables and views atomically and idempotently."""

import shutil
from collections import Counter

import pytest

from linernotes.errors import KeyViolationError
from linernotes.jobs.nested_catalog import apply_delivery, build_from_documents
from linernotes.jobs.refreshing import refresh_catalog
from linernotes.plans.hierarchy import label_roots
from linernotes.plans.plain_sql import plain_sql
from linernotes.plans.upkeep import refresh_nested_catalog
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.sources.deliveries import FEEDS, feed_parser
from linernotes.sources.lines import get_valid_records
from linernotes.sources.staged import StagedData
from tests.helpers import (
    to_multiset,
    collect_tables,
    create_lines_df,
    run_sql,
    stopped_before_writing,
)
from tests.made_up_data import as_xml, write_tables


def collect_sorted(dfs, sort_column):
    rows = [row.asDict(recursive=True) for df in dfs for row in df.collect()]
    return sorted(rows, key=lambda row: row[sort_column])


def expected_view_rows(data_dir, folder, documents):
    """Run the reference SQL for the three reconciliation views on the latest document per ID."""
    folder.mkdir()
    latest_documents = {}
    for kind, ordered in documents.items():
        by_id = {(document["id"] or {}).get("val"): document for document in ordered}
        latest_documents[f"nested_{kind}"] = [
            by_id[key] for key in by_id if key is not None
        ]
    snapshot_dir = write_tables(folder, **latest_documents)
    for table in ("artist", "label", "url"):
        shutil.copyfile(
            f"{data_dir}/flat_{table}.parquet", folder / f"flat_{table}.parquet"
        )
    rows = Counter()
    for plan in ("classified_artists", "classified_labels"):
        rows.update(
            (f"v_{plan}", *row, None, None)
            for row in run_sql(snapshot_dir, plain_sql(plan))[1]
        )
    _, links = run_sql(snapshot_dir, plain_sql("shared_urls"))
    return rows + Counter(
        ("v_shared_urls", url, kind, *ids) for url, *ids, kind in links
    )


def test_refresh_changes_match_snapshot_diff(spark, any_dir, tmp_path):
    data = StagedData(spark, any_dir)
    staged = {
        kind: collect_sorted([data.documents(kind)], "doc_no")
        for kind in DOCUMENT_SCHEMAS
    }
    parsed = {
        feed: get_valid_records(feed_parser(feed)(data.lines(feed)), "line_id")
        for feed in FEEDS
    }
    updated = {
        kind: staged[kind]
        + collect_sorted([parsed[f"{kind}_json"], parsed[f"{kind}_xml"]], "line_id")
        for kind in DOCUMENT_SCHEMAS
    }
    before = expected_view_rows(any_dir, tmp_path / "before", staged)
    after = expected_view_rows(any_dir, tmp_path / "after", updated)
    changes = {"added": after - before, "removed": before - after}
    expected = [
        (view, change, *values)
        for change in changes
        for view, *values in changes[change]
    ]
    assert to_multiset(refresh_nested_catalog(spark, any_dir)) == to_multiset(expected)


def test_replayed_or_empty_delivery_is_noop(spark, awkward_dir, warehouse):
    assert not refresh_nested_catalog(spark, awkward_dir, warehouse.root).isEmpty()
    after_first_refresh = collect_tables(warehouse.nested_modeled)
    delivery = {feed: StagedData(spark, awkward_dir).lines(feed) for feed in FEEDS}
    for next_delivery in (delivery, {"artist_xml": create_lines_df(spark, [])}):
        assert refresh_catalog(warehouse, next_delivery).isEmpty()
    assert collect_tables(warehouse.nested_modeled) == after_first_refresh


@pytest.fixture
def documents(spark, awkward_dir, warehouse):
    staged = {
        kind: StagedData(spark, awkward_dir).documents(kind)
        for kind in DOCUMENT_SCHEMAS
    }
    build_from_documents(warehouse, staged)
    return staged


@pytest.mark.usefixtures("documents")
def test_interrupted_delivery_changes_nothing_and_retry_creates_stub_parents(
    spark, warehouse
):
    orphan = as_xml("label", {"id": {"val": 600}, "parentlabel": {"val": "New Owner"}})
    delivery = {"label_xml": create_lines_df(spark, [orphan, "<label>cut"], "monday")}
    before = collect_tables(warehouse.nested_staging), collect_tables(
        warehouse.nested_modeled
    )
    with stopped_before_writing("key_audit"):
        apply_delivery(warehouse, delivery)
    assert (
        collect_tables(warehouse.nested_staging),
        collect_tables(warehouse.nested_modeled),
    ) == before
    apply_delivery(warehouse, delivery)
    assert label_roots(spark, warehouse.root).filter("label_id = 600").count() == 1
    final_labels = warehouse.nested_modeled.table("label_final")
    (stub,) = final_labels.filter("is_stub AND label_name = 'New Owner'").collect()
    assert final_labels.filter("label_id = 600").first().par_id == stub.label_id
    malformed = warehouse.nested_staging.table("malformed_delivery_lines")
    assert malformed.select("file_name", "raw_line").collect() == [
        ("monday", "<label>cut")
    ]


def test_build_with_duplicate_generated_keys_leaves_tables_unchanged(
    warehouse, documents
):
    before = collect_tables(warehouse.nested_staging), collect_tables(
        warehouse.nested_modeled
    )
    assert (
        not warehouse.nested_modeled.table("key_audit").filter("NOT passed").isEmpty()
    )
    with_duplicates = documents | {
        "label": documents["label"].union(documents["label"])
    }
    with pytest.raises(KeyViolationError, match="Keys of label_url repeat"):
        build_from_documents(warehouse, with_duplicates)
    assert (
        collect_tables(warehouse.nested_staging),
        collect_tables(warehouse.nested_modeled),
    ) == before
