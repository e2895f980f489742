"""Tests for inferring owners from the hosts and paths of synthetic URLs."""

from linernotes.plans.linking import link_urls_by_pattern
from linernotes.plans.reconciliation import url_owners
from tests.helpers import to_multiset, run_sql
from tests.made_up_data import write_tables

NO_MATCH = (None, 0, None, None)
EXPECTED = {
    "http://www.cafe-noir.example/": ("host", 1, "artist", 1),
    "HTTPS://CAFENOIR.BANDS.EXAMPLE/album/7": ("host", 1, "artist", 1),
    "https://wiki.example/Caf%C3%A9_Noir.html?from=list": ("path", 1, "artist", 1),
    "https://shop.example/cafe-noir-7500/": ("path", 1, "artist", 1),
    "https://cafe-noir.example/studio-54": ("path", 1, "artist", 3),
    "https://shop.example/blue-hour": ("path", 2, None, None),
    "https://shop.example/label/12-blue-hour": ("path", 1, "label", 1),
    "https://shop.example/artists/blue-hour": ("path", 1, "artist", 2),
    "https://shop.example/label/cafe-noir": NO_MATCH,
    "https://shop.example/artist/311": NO_MATCH,
    "not an address %": NO_MATCH,
    None: NO_MATCH,
}


def test_extracts_owner_names_from_paths_and_hosts(spark, tmp_path):
    names = ["Café Noir", "Blue Hour", "Studio 54", "Studio", "311", "", None]
    data_dir = write_tables(
        tmp_path,
        flat_artist=[
            {"artist_id": n, "artist_name": name} for n, name in enumerate(names, 1)
        ],
        flat_label=[{"label_id": 1, "label_name": "BLUE HOUR"}],
        flat_url=[{"url_id": n, "link": link} for n, link in enumerate(EXPECTED)] * 2,
    )
    result_df = link_urls_by_pattern(spark, data_dir).drop("url_id", "owner_name")
    assert to_multiset(result_df) == to_multiset(
        (link, *owner) for link, owner in EXPECTED.items()
    )


def test_returns_one_row_per_distinct_url(spark, any_dir):
    _, expected_urls = run_sql(
        any_dir, "SELECT DISTINCT url_id, nullif(link, '\\N') FROM flat_url"
    )
    assert to_multiset(
        link_urls_by_pattern(spark, any_dir).select("url_id", "link")
    ) == to_multiset(expected_urls)


def test_inferred_owners_agree_with_held_out_nested_catalog(spark, sample_dir):
    def normalize_name(name):
        return "".join(filter(str.isalnum, name.lower()))

    def collect_owners_by_url(plan):
        rows = plan(spark, sample_dir).collect()
        return {
            row.link: normalize_name(row.owner_name) for row in rows if row.owner_name
        }

    reference = collect_owners_by_url(url_owners)
    inferred = collect_owners_by_url(link_urls_by_pattern)
    agreements = [
        reference[link] == inferred[link] for link in reference.keys() & inferred.keys()
    ]
    assert len(agreements) >= 10
    assert sum(agreements) >= 0.9 * len(agreements)
