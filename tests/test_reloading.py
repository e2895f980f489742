"""Tests for reloading a single synthetic dump into an existing flat catalog."""

import pytest

from linernotes.catalog import audits
from linernotes.errors import CatalogError
from linernotes.jobs.flat_catalog import (
    build_flat_catalog,
    get_catalog_status,
    reload_dump,
)
from linernotes.schemas.flat import FLAT_TABLES
from linernotes.storage.warehouse import Warehouse
from tests.helpers import to_multiset, stopped_before_writing
from tests.made_up_data import format_dump_line

INITIAL_ROWS = {
    "area": [{"area_id": 5}],
    "artist": [{"artist_id": 2, "area_id": 5, "gender": 1}],
    "event": [{"event_id": 1, "event_type": 1}],
    "event_type": [{"code": 1}, {"code": 2}],
    "gender": [{"code": 1}, {"code": 2}],
}


def write_dump(path, table, rows, n_broken=0):
    path.write_text(
        "".join(format_dump_line(table, row) for row in rows) + "broken\n" * n_broken
    )
    return str(path)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    dump_dir = tmp_path_factory.mktemp("dumps")
    warehouse = Warehouse(spark)
    for table in FLAT_TABLES:
        write_dump(
            dump_dir / f"{table}.tsv", table, INITIAL_ROWS.get(table, []), n_broken=1
        )
    build_flat_catalog(warehouse, str(dump_dir))
    return warehouse


def test_reload_applies_bad_record_budget_per_file_and_preserves_other_tables(
    built, tmp_path
):
    for part_index, n_malformed in enumerate([100, 100, 101]):
        write_dump(
            tmp_path / f"part-{part_index}", "work", [{"work_id": 7}], n_malformed
        )
    status = {
        row[0]: row[1:] for row in reload_dump(built, "work", str(tmp_path)).collect()
    }
    assert status["work"] == (2, 1, 301, 1, 0, None)
    assert status["place_type"] == (0, 0, 1, 0, 0, 0)
    assert built.flat_modeled.superseded_folders("artist") == []


@pytest.mark.parametrize(
    ("table", "row"),
    [
        ("event", {"event_id": 3, "event_type": 9}),
        ("area", {"area_id": 6}),
        ("gender", {"code": 3}),
    ],
)
def test_incremental_audits_match_full_catalog_audits(built, tmp_path, table, row):
    read_table = built.flat_modeled.table
    before = to_multiset(read_table("foreign_key_audit"))
    reload_dump(built, table, write_dump(tmp_path / "newer", table, [row] * 2))
    assert to_multiset(read_table("primary_key_audit")) == to_multiset(
        audits.flat_primary_keys(read_table, FLAT_TABLES)
    )
    assert (
        to_multiset(read_table("foreign_key_audit"))
        == to_multiset(audits.flat_foreign_keys(read_table))
        != before
    )
    assert to_multiset(read_table("unused_code_audit")) == to_multiset(
        audits.find_unused_codes(read_table)
    )


def test_interrupted_reload_changes_nothing_and_can_be_retried(built, tmp_path):
    dump_path = write_dump(tmp_path / "links", "url", [{"url_id": 1}], n_broken=5)
    before = to_multiset(get_catalog_status(built))
    with stopped_before_writing("primary_key_audit"):
        reload_dump(built, "url", dump_path)
    assert to_multiset(get_catalog_status(built)) == before
    assert (
        built.flat_staging.table("url").count()
        == built.flat_modeled.table("url").count()
        == 0
    )
    reload_dump(built, "url", dump_path)
    assert (
        built.flat_staging.table("url").count()
        == built.flat_modeled.table("url").count()
        == 1
    )


def test_reload_rejects_unbuilt_catalog_and_unknown_table(warehouse, tmp_path):
    with pytest.raises(CatalogError, match="build it first"):
        reload_dump(warehouse, "url", str(tmp_path))
    with pytest.raises(CatalogError, match="no table song"):
        reload_dump(warehouse, "song", str(tmp_path))
