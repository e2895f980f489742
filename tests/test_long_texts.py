"""Tests that very long synthetic strings are processed in linear time without truncation."""

import threading

import pytest

from linernotes.plans import learning, linking, reconciliation
from tests.made_up_data import write_tables

LONG_TEXT = " ".join(f"w{n}" for n in range(30_000))

# On these inputs, linear algorithms take seconds while quadratic ones take many minutes.
TIMEOUT_SECONDS = 90


@pytest.fixture(autouse=True)
def cancelled_if_slow(spark):
    timer = threading.Timer(TIMEOUT_SECONDS, spark.sparkContext.cancelAllJobs)
    timer.start()
    yield
    timer.cancel()


def test_group_matching_uses_last_word_of_long_title(spark, tmp_path):
    groups = [
        {"rel_gr_id": n, "artist_id": 1, "rel_gr_name": f"{LONG_TEXT} {suffix}"}
        for n, suffix in enumerate(["dawn", "dusk", "noon"])
    ]
    orphan = {
        "rel_id": 1,
        "artist_id": 1,
        "rel_group": 9,
        "rel_name": f"{LONG_TEXT} DUSK (live)",
    }
    data_dir = write_tables(tmp_path, flat_release_group=groups, flat_release=[orphan])
    assert learning.recover_release_groups(spark, data_dir).first().predicted_group == 1


def test_tracking_parameter_check_scans_entire_query_string(spark, tmp_path):
    base_url = "https://tide.example/"
    links = [base_url + "?ref=" * 50_000, base_url + "?ref=" * 50_000 + "&page=2"]
    data_dir = write_tables(
        tmp_path,
        flat_url=[{"url_id": n, "link": link} for n, link in enumerate(links)],
        nested_label=[{"doc_no": 1, "urls": {"url": [{"val": base_url}]}}],
    )
    matches_df = reconciliation.near_shared_urls(spark, data_dir)
    assert [row.flat_id for row in matches_df.collect()] == [0]


def test_all_parenthesized_suffixes_are_stripped_from_title(spark, tmp_path):
    work = {
        "line_id": 1,
        "feed": "work",
        "file_name": "f",
        "raw_line": "7\t\tTide\t\t\t\t",
    }
    titles = ["Tide" + " (live)" * 50_000, "Tide" + " (live)" * 50_000 + " )"]
    recordings = [
        {"rec_id": n, "artist_id": 1, "rec_name": name} for n, name in enumerate(titles)
    ]
    data_dir = write_tables(tmp_path, source_lines=[work], flat_recording=recordings)
    assert linking.link_works_to_recordings(spark, data_dir).collect() == [
        (7, "tide", 1, 1, 0)
    ]
