"""Tests that physical plans scale: pruned scans and no single-partition bottlenecks."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from linernotes.catalog.reports import long_recordings, orphan_releases
from linernotes.catalog.summaries import length_quantiles
from linernotes.plans import cleaning, reports
from linernotes.plans.registry import all_plans, topic_of
from linernotes.session import temporary_settings
from tests.helpers import CLUSTER_LIKE_CONF, get_executed_plan

PLANS = all_plans()
TOPICS = ("audits", "reports", "reconciliation", "hierarchy", "linking", "learning")
ANALYTICAL_PLAN_NAMES = [
    name for name, plan in PLANS.items() if topic_of(plan) in TOPICS
]

ALLOWED_SINGLE_PARTITION_PATTERNS = {
    "a total for each task": r"Aggregate\(keys?=\[\], functions=\[partial_",
    "the size of each numbered run": r"Aggregate\(keys=\[_run#",
    "edges that were counted and fit one block": r"output=\[high#\w+, low#",
}


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: (\S+)", get_executed_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


@pytest.fixture(autouse=True)
def planned_for_a_cluster(spark):
    with temporary_settings(
        spark, CLUSTER_LIKE_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def stored_steps(monkeypatch):
    """Capture the executed plan of every intermediate Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize("name", ANALYTICAL_PLAN_NAMES)
def test_broadcast_and_single_partition_exchanges_have_bounded_input(
    spark, awkward_dir, stored_steps, name
):
    nodes = "\n".join(
        [get_executed_plan(PLANS[name](spark, awkward_dir)), *stored_steps]
    ).splitlines()
    nodes = [node for node in nodes if not re.search(r"- (Project|Filter) ", node)]
    for node, child in zip(nodes, nodes[1:]):
        assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", node)
        if "BroadcastExchange" in node:
            assert re.search(
                r"TakeOrderedAndProject|Aggregate\(keys=\[_groupingexpression", child
            )
        if "Exchange SinglePartition" in node:
            assert any(
                re.search(pattern, child)
                for pattern in ALLOWED_SINGLE_PARTITION_PATTERNS.values()
            )


@pytest.mark.parametrize(
    ("name", "needed"),
    {
        "top_recording_artists": "artist_id artist_name",
        "top_start_cities": "begin_area_id area_id area_name area_type",
        "orphan_releases": "rel_id rel_name rel_group rel_gr_id",
        "classified_artists": "artist_name realname data_quality val groups name zid",
    }.items(),
)
def test_scans_prune_unused_columns(spark, awkward_dir, name, needed):
    assert get_scanned_columns(PLANS[name](spark, awkward_dir)) == set(needed.split())


def test_filters_on_typed_columns_are_pushed_down_to_warehouse_scans(
    spark, awkward_dir, warehouse
):
    for clean_table in (cleaning.clean_area, cleaning.clean_place):
        clean_table(spark, awkward_dir, warehouse.root)
    plan = get_executed_plan(reports.places_in_area(spark, warehouse.root))
    assert plan.count("EqualTo(area_id,222)") == 2


@pytest.mark.parametrize(
    "report",
    [
        partial(long_recordings, area_id=38, factor=0.5),
        length_quantiles,
        orphan_releases,
    ],
    ids=["long_recordings", "length_quantiles", "orphan_releases"],
)
def test_hot_parent_key_triggers_skew_join_optimization(spark, report):
    parent_id = "if(id % 3 = 0, 0, id % 500)"
    children = spark.range(60_000, numPartitions=8).selectExpr(
        f"{parent_id} artist_id",
        f"{parent_id} rel_group",
        "id length",
        "id rel_id",
        "'' rel_name",
    )
    parents = spark.range(500).selectExpr(
        "id artist_id", "id rel_gr_id", "38L area_id", "string(id) artist_name"
    )
    result = report(children, parents)
    with temporary_settings(
        spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        result.collect()
    assert "skew=true" in get_executed_plan(result)
