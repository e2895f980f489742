"""Skew tests: with one URL in a third of each catalog, no task may produce a third of the pairs."""

import pytest
from pyspark.sql import functions as F

from linernotes.operators.ordering import build_range_filter
from linernotes.plans import reconciliation, streams
from linernotes.session import temporary_settings
from tests.helpers import get_executed_plan, largest_task_share
from tests.made_up_data import write_tables

N_ROWS = 6_000
N_LINKS = (N_ROWS // 3) ** 2 + 2 * N_ROWS // 3


@pytest.fixture(scope="module")
def popular_dir(tmp_path_factory):
    urls = [f"https://{n if n % 3 else 'popular'}.example/" for n in range(N_ROWS)]
    return write_tables(
        tmp_path_factory.mktemp("popular"),
        flat_url=[{"url_id": n, "link": url} for n, url in enumerate(urls)],
        flat_label=[{"label_id": n, "label_name": f"Label {n}"} for n in range(4)],
        nested_label=[
            {
                "doc_no": n,
                "id": {"val": n},
                "name": {"val": f"Label {n}"},
                "urls": {"url": [{"val": url}]},
            }
            for n, url in enumerate(urls)
        ],
    )


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_query_distributes_pairs_across_tasks(spark, popular_dir):
    links = reconciliation.shared_urls(spark, popular_dir)
    assert largest_task_share(links) < 1 / 3
    assert (
        links.count()
        == links.select("flat_id", "nested_id").distinct().count()
        == N_LINKS
    )


def test_stored_view_distributes_pairs_across_tasks(spark, popular_dir, warehouse):
    counts = reconciliation.reconcile_catalogs(
        spark, popular_dir, warehouse.root
    ).collect()
    assert ("v_shared_urls", "Total", N_LINKS) in counts
    assert (
        largest_task_share(spark.table(warehouse.reporting.full_name("v_shared_urls")))
        < 1 / 3
    )


def test_shared_url_count_avoids_join(spark, popular_dir):
    total = reconciliation.shared_url_count(spark, popular_dir)
    assert total.collect() == [(N_LINKS,)]
    assert "Join" not in get_executed_plan(total)


def test_label_urls_are_joined_only_for_labels_with_matching_names(spark, popular_dir):
    urls = reconciliation.label_urls_across_sources(spark, popular_dir)
    intermediate_paths = [path for path in urls.inputFiles() if popular_dir not in path]
    assert urls.count() == 2 * N_ROWS // 3 + 2
    assert spark.read.parquet(*intermediate_paths).count() < 2 * urls.count()


def test_stream_distributes_batch_pairs_across_tasks(spark, popular_dir):
    links = streams.stream_shared_urls(spark, popular_dir)
    rows_per_file = links.groupBy(F.input_file_name()).count().collect()
    first_batch_counts = [n for path, n in rows_per_file if "-base/" in path]
    assert sum(n for _, n in rows_per_file) == N_LINKS
    assert max(first_batch_counts) < sum(first_batch_counts) / 3


def test_batch_with_late_id_reads_only_matching_id_ranges(spark, popular_dir):
    batch = spark.createDataFrame(
        [(n,) for n in (7, *range(5_900, 5_950))], "url_id bigint"
    )
    filtered = spark.read.parquet(f"{popular_dir}/flat_url.parquet").filter(
        build_range_filter(batch, "url_id")
    )
    assert filtered.count() == batch.count()
    assert "PushedFilters: [Or(" in get_executed_plan(filtered)
