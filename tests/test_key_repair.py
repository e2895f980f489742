"""Tests that repaired flat tables have valid keys and all removed data is recorded."""

from datetime import datetime

import pytest

from linernotes.catalog import key_repair
from linernotes.errors import KeyViolationError
from linernotes.jobs.key_repair import repair_keys
from linernotes.plans.upkeep import repair_flat_keys
from linernotes.schemas.flat import LOOKUP_TABLES, ENTITIES
from linernotes.sources.staged import StagedData
from tests.helpers import to_multiset, collect_tables


def test_deduplication_keeps_latest_record_and_breaks_ties_by_highest_foreign_key(
    spark,
):
    old = datetime(2012, 1, 1)
    new = datetime(2019, 1, 1)
    latest = [(1, "A", 5, new), (2, "A", -1, None), (3, "A", 1, old)]
    duplicates = [
        (1, "Z", 4, new),
        (1, "Z", 9, old),
        (1, "Z", 9, None),
        (2, "Z", None, None),
        latest[0],
    ]
    schema = "rec_id bigint, rec_name string, artist_id bigint, last_up timestamp_ntz"
    versions_df = spark.createDataFrame(latest + duplicates * 2, schema)
    latest_df = key_repair.get_latest_records("recording", versions_df)
    assert to_multiset(latest_df.select(versions_df.columns)) == to_multiset(latest)
    dropped_df = key_repair.get_dropped_records("recording", versions_df, latest_df)
    assert to_multiset(dropped_df) == to_multiset((*row, 2) for row in duplicates)


def test_repair_records_all_removed_data_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    log = repair_flat_keys(spark, awkward_dir, warehouse.root).collect()
    data = StagedData(spark, awkward_dir)
    layer = warehouse.flat_repaired
    repaired_tables = {name: layer.table(name) for name in ENTITIES}
    first_run_rows = {name: to_multiset(df) for name, df in repaired_tables.items()}
    for name, rows in first_run_rows.items():
        n_dropped = sum(
            row.n_copies for row in layer.table(f"{name}_dropped").collect()
        )
        assert rows.total() + n_dropped == data.typed(name).count()
    cleared = [
        (*row[:2], column) for row in log for column in row.cleared.split(",") if column
    ]
    assert (
        to_multiset(layer.table("cleared_values").dropna().drop("value"))
        == to_multiset(cleared)
        != to_multiset([])
    )
    lookup_tables = {name: data.typed(name) for name in LOOKUP_TABLES}
    assert repair_keys(warehouse, repaired_tables, lookup_tables).isEmpty()
    assert {name: to_multiset(layer.table(name)) for name in ENTITIES} == first_run_rows


def test_tables_are_not_published_if_key_violations_remain(
    spark, awkward_dir, warehouse, monkeypatch
):
    original = key_repair.dangling_cells
    monkeypatch.setattr(
        key_repair, "dangling_cells", lambda tables: original(tables).limit(0)
    )
    with pytest.raises(KeyViolationError, match="artist.end_area_id"):
        repair_flat_keys(spark, awkward_dir, warehouse.root)
    assert collect_tables(warehouse.flat_repaired) == {}
