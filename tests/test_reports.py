"""Tests for reports and data quality checks on synthetic rows that can be verified by hand."""

import pytest

from linernotes.catalog import reports
from linernotes.plans import audits, hierarchy, modeling, reconciliation
from tests.helpers import to_multiset
from tests.made_up_data import write_tables


@pytest.mark.parametrize("first_recent_id", [0, 90, 495, 500])
def test_recent_artist_recordings_returns_lowest_ids_at_any_offset(
    spark, monkeypatch, first_recent_id
):
    monkeypatch.setattr(reports, "IDS_TRIED_FIRST", 100)
    artist = spark.createDataFrame(
        [(1, "Old", 1960), (2, "New", 2010)],
        "artist_id long, artist_name string, begin_year long",
    )
    credits = [(n, 1) for n in range(500)] + [
        (n, 2) for n in range(first_recent_id, 500)
    ] * 2
    recording = spark.createDataFrame(credits, "rec_id long, artist_id long")
    with_titles = recording.selectExpr("*", "'Song' AS rec_name")
    result = reports.recent_artist_recordings(artist, with_titles, after=2000, k=12)
    assert [row.id for row in result.collect()] == sorted(
        n for n, artist_id in credits if artist_id == 2
    )[:12]


def test_repeated_flat_ids_distinguishes_exact_duplicates_from_revisions(
    spark, tmp_path
):
    links = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, None), (3, "\\N")]
    data_dir = write_tables(
        tmp_path, flat_url=[{"url_id": n, "link": link} for n, link in links]
    )
    assert to_multiset(audits.repeated_flat_ids(spark, data_dir)) == to_multiset(
        [("url", 2, 2, 1), ("url", 3, 3, 2)]
    )


def test_duplicate_places_requires_same_address_and_area(spark, tmp_path):
    entries = [
        ("Old Hall", "1 Quay", "7"),
        ("old  hall ", "1 QUAY", "007"),
        ("Old Hall", "2 Quay", "7"),
        ("Old Hall", "1 Quay", "8"),
        *[("Old Hall", "1 Quay", "\\N")] * 2,
        *[("Barn", None, "7")] * 2,
    ]
    places = [
        {"place_id": n, "place_name": name, "address": address, "area_id": area}
        for n, (name, address, area) in enumerate(entries)
    ]
    result = audits.duplicate_places(spark, write_tables(tmp_path, flat_place=places))
    assert to_multiset(result.select("place_id", "original_id")) == to_multiset(
        [(1, 0), (7, 6)]
    )


def test_audit_dates_assigns_first_matching_status(spark, tmp_path):
    end_dates_by_status = {
        "missing": (None, "\\N", ""),
        "partial": ("2005", "2", None),
        "impossible": ("2005", "2", "29"),
        "before_begin": ("99", "1", "1"),
        "century_restored": ("19", "1", "1"),
        "sound": ("2004", "2", "29"),
    }
    begin_date = {"begin_year": "2000", "begin_month": "1", "begin_day": "1"}
    labels = [
        begin_date
        | {"label_id": n, "end_year": year, "end_month": month, "end_day": day}
        for n, (year, month, day) in enumerate(end_dates_by_status.values())
    ]
    expected = [("label", "end_date", status, 1) for status in end_dates_by_status]
    result = audits.audit_dates(spark, write_tables(tmp_path, flat_label=labels))
    assert to_multiset(result) == to_multiset(
        [*expected, ("label", "begin_date", "sound", 6)]
    )


def test_canonical_bands_uses_most_frequent_non_null_spelling(spark, tmp_path):
    mentions = [
        (1, "Tide"),
        (1, "Tide"),
        (1, "TIDE"),
        *[(1, None)] * 3,
        (2, None),
        (None, "Lost"),
    ]
    member = {
        "doc_no": 1,
        "groups": {"name": [{"zid": n, "val": name} for n, name in mentions]},
    }
    result = modeling.canonical_bands(
        spark, write_tables(tmp_path, nested_artist=[member])
    )
    assert to_multiset(result) == to_multiset([(1, "Tide", 2, 6), (2, None, 0, 1)])


def test_only_dangling_parent_references_are_cleared(spark, tmp_path):
    parents = [
        None,
        {"zid": 0, "val": "Kept"},
        {"zid": 9, "val": "Lost"},
        {"val": "No id"},
    ]
    labels = [
        {"doc_no": n, "id": {"val": n}, "parentlabel": p} for n, p in enumerate(parents)
    ]
    result = hierarchy.clear_dangling_parents(
        spark, write_tables(tmp_path, nested_label=labels)
    )
    rows = (
        result.orderBy("label_id").select("par_id", "par_name", "was_cleared").collect()
    )
    assert rows == [(None, None, False), (0, "Kept", False), *[(None, None, True)] * 2]


def test_near_shared_urls_finds_urls_equal_only_after_normalization(spark, tmp_path):
    base_url = "https://tide.example/about"
    variants = [
        "HTTP://WWW.TIDE.EXAMPLE/About/ ",
        f"{base_url}#top",
        f"{base_url}/?ref=a&utm_source=b",
    ]
    excluded = [
        base_url,
        f"{base_url}?page=2",
        f"{base_url}?ref=a&page=2",
        f"{base_url}/us",
        "/",
        None,
    ]
    data_dir = write_tables(
        tmp_path,
        flat_url=[
            {"url_id": n, "link": link} for n, link in enumerate(variants + excluded)
        ],
        nested_label=[{"doc_no": 1, "urls": {"url": [{"val": base_url}, {"val": ""}]}}],
    )
    rows = reconciliation.near_shared_urls(spark, data_dir).collect()
    assert sorted(row.flat_url for row in rows) == sorted(variants)
