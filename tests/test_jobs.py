"""What the batch jobs store besides the rows they return, and how they behave when run again."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linernotes.catalog import hierarchy
from linernotes.errors import KeyViolationError, TableExistsError, UnreadableValueError
from linernotes.jobs import label_delivery
from linernotes.jobs.nested_catalog import build_nested_catalog, model_table
from linernotes.plans import (
    cleaning,
    exploration,
    loading,
    modeling,
    reconciliation,
    reports,
)
from linernotes.plans.hierarchy import repair_label_parents
from linernotes.plans.plain_sql import plain_sql
from linernotes.sources.staged import StagedData
from linernotes.storage.warehouse import Layer
from tests.helpers import to_multiset, create_lines_df, run_sql
from tests.made_up_data import as_json, write_tables


def test_loading_again_doubles_nothing_and_keeps_malformed_lines(
    spark, sample_dir, warehouse
):
    first = loading.ingest_flat_dumps(spark, sample_dir, warehouse.root).collect()
    assert to_multiset(
        loading.ingest_flat_dumps(spark, sample_dir, warehouse.root)
    ) == to_multiset(first)
    staging = warehouse.flat_staging
    refused = {file.file_name for file in first if not file.accepted}
    assert refused
    assert refused.isdisjoint(row.file_name for row in staging.table("work").collect())
    assert staging.table("malformed_lines").count() == sum(
        file.n_malformed for file in first
    )


def test_an_inferred_table_has_the_detected_names_and_types(
    spark, sample_dir, warehouse
):
    fields = loading.infer_dump_schema(spark, sample_dir, warehouse.root).filter(
        "feed = 'work'"
    )
    names = [field.column_name for field in fields.orderBy("field_no").collect()]
    assert warehouse.flat_staging.table("work_inferred").dtypes == [
        (name, "bigint" if name.startswith("int64") else "string") for name in names
    ]


def test_strict_cleaning_fails_before_it_touches_the_table(
    spark, awkward_dir, warehouse, tmp_path
):
    readable = write_tables(
        tmp_path, flat_area=[{"area_id": 1, "area_type": "", "end_day": "\\N"}]
    )
    cleaning.clean_area(spark, readable, warehouse.root, strict=True)
    with pytest.raises(UnreadableValueError, match="not integers"):
        cleaning.clean_area(spark, awkward_dir, warehouse.root, strict=True)
    assert warehouse.flat_modeled.table("area").count() == 1
    assert (
        cleaning.clean_url(spark, awkward_dir, warehouse.root, strict=True).count()
        == 90
    )


def test_each_run_snapshots_into_a_folder_of_its_own(
    spark, awkward_dir, warehouse, caplog
):
    with caplog.at_level(logging.WARNING):
        for _ in range(2):
            typed = cleaning.clean_recording(spark, awkward_dir, warehouse.root)
    assert "recording has 90 rows" in caplog.text
    runs = list(
        Path(warehouse.snapshot_folder.removeprefix("file:"), "recording").iterdir()
    )
    assert len(runs) == 2
    assert sorted(stage.name for stage in runs[0].iterdir()) == [
        "cast",
        "input",
        "replaced",
    ]
    assert to_multiset(
        spark.read.json(str(runs[0] / "cast"), typed.schema)
    ) == to_multiset(typed)


def test_a_trial_cleans_a_sample_and_leaves_the_full_table(spark, any_dir, warehouse):
    full = to_multiset(cleaning.clean_area(spark, any_dir, warehouse.root))
    summary = cleaning.trial_clean_area(
        spark, any_dir, warehouse.root, n_rows=20
    ).first()
    trial = warehouse.flat_modeled.table("area_trial").collect()
    codes = {row.code for row in StagedData(spark, any_dir).raw("area_type").collect()}
    n_rows = min(20, full.total())
    assert summary == (n_rows, n_rows, sum(row.area_type not in codes for row in trial))
    assert (
        to_multiset(trial) <= full == to_multiset(warehouse.flat_modeled.table("area"))
    )


def test_a_preview_shows_typed_rows(spark, awkward_dir):
    preview = to_multiset(exploration.preview_artists(spark, awkward_dir, n_rows=4))
    assert preview.total() == 4
    assert preview <= to_multiset(StagedData(spark, awkward_dir).typed("artist"))


def test_code_lists_are_only_replaced_on_request(spark, awkward_dir, warehouse):
    warehouse.flat_modeled.create("script", spark.range(1))
    with pytest.raises(TableExistsError, match="script"):
        cleaning.model_lookups(spark, awkward_dir, warehouse.root)
    assert not warehouse.flat_modeled.has_table("gender")
    cleaning.model_lookups(spark, awkward_dir, warehouse.root, replace=True)
    assert warehouse.flat_modeled.table("gender").columns == ["code", "name", "comment"]
    assert warehouse.flat_modeled.table("label_type").columns == ["code", "name"]


def test_filtered_documents_keep_their_nesting(spark, awkward_dir, warehouse):
    modeling.drop_incorrect_documents(spark, awkward_dir, warehouse.root)
    staged = StagedData(spark, awkward_dir).documents("artist")
    assert warehouse.nested_staging.table("artist_clean").schema == staged.schema


def test_documents_are_numbered_in_the_order_of_their_files(warehouse, tmp_path):
    names = [f"Revision {n}" for n in range(1, 31)]
    lines = [as_json({"id": {"val": 1}, "name": {"val": name}}) for name in names]
    # Spark reads the larger file first, although it was delivered last.
    (tmp_path / "day-1.json").write_text("\n".join(lines[:2]))
    (tmp_path / "day-2.json").write_text("\n".join(lines[2:]))
    build_nested_catalog(warehouse, str(tmp_path), str(tmp_path))
    staged = warehouse.nested_staging.table("label")
    assert hierarchy.find_root_owners(staged).first().root_name == names[-1]
    assert to_multiset(staged.select("doc_no", "name.val")) == to_multiset(
        enumerate(names, 1)
    )


@pytest.mark.parametrize(
    ("plan", "dying_table"),
    [
        (loading.build_nested_catalog, "label_clean"),
        (repair_label_parents, "label_parent_ids"),
        (modeling.merge_label_delivery, "malformed_delivery_lines"),
    ],
)
def test_a_job_ends_at_a_failed_step_and_finishes_when_run_again(
    spark, awkward_dir, warehouse, monkeypatch, plan, dying_table
):
    replace = Layer.replace

    def replace_or_die(layer, name, rows, schema=None):
        if name == dying_table:
            rows = rows.withColumn("failure", F.raise_error("stopped").cast("int"))
        return replace(layer, name, rows, schema)

    with monkeypatch.context() as patched, pytest.raises(
        PySparkException, match="stopped"
    ):
        patched.setattr(Layer, "replace", replace_or_die)
        plan(spark, awkward_dir, warehouse.root)
    assert not warehouse.nested_modeled.has_table("label_final")
    _, expected = run_sql(awkward_dir, plain_sql(plan.__name__))
    assert to_multiset(plan(spark, awkward_dir, warehouse.root)) == to_multiset(
        expected
    )


def test_generated_keys_that_repeat_leave_the_previous_table_live(
    spark, awkward_dir, warehouse
):
    documents = StagedData(spark, awkward_dir).documents("artist")
    previous = to_multiset(model_table(warehouse.nested_modeled, "artist", documents))
    with pytest.raises(KeyViolationError):
        model_table(warehouse.nested_modeled, "artist", documents.union(documents))
    assert to_multiset(warehouse.nested_modeled.table("artist")) == previous


def test_a_one_off_run_leaves_no_namespace_behind(spark, awkward_dir):
    before = to_multiset(spark.sql("SHOW DATABASES"))
    for plan in (
        cleaning.clean_area,
        modeling.model_artist,
        modeling.merge_label_delivery,
    ):
        assert not plan(spark, awkward_dir).isEmpty()
    assert to_multiset(spark.sql("SHOW DATABASES")) == before


def test_stubs_are_numbered_by_old_id_and_name_and_their_children_follow(spark):
    label = spark.createDataFrame(
        [(10, 99, "B"), (2, 99, "A"), (3, None, "C"), (4, 98, None), (5, 10, "Known")],
        "label_id bigint, par_id bigint, par_name string",
    ).selectExpr("*", "'Child' AS label_name")
    repaired = hierarchy.backfill_parents(
        label, hierarchy.generate_parent_ids(label)
    ).collect()
    assert {r.label_id: r.label_name for r in repaired if r.is_stub} == {
        11: "C",
        12: "A",
        13: "B",
    }
    parents = {row.label_id: row.par_id for row in repaired if not row.is_stub}
    assert parents == {10: 13, 2: 12, 3: 11, 4: 98, 5: 10}


def test_repair_stores_its_mapping_and_audits_and_leaves_nothing_to_repair(
    spark, awkward_dir, warehouse
):
    repaired = repair_label_parents(spark, awkward_dir, warehouse.root)
    modeled = warehouse.nested_modeled
    assert hierarchy.find_missing_parents(repaired).isEmpty()
    assert (
        modeled.table("label_parent_ids").count()
        == repaired.filter("is_stub").count()
        > 0
    )
    assert modeled.table("label_final_key_audit").first().n_rows == repaired.count()
    links = modeled.table("label_final_link_audit")
    assert links.filter("child_table = 'label_url'").first().n_orphans == 0


def test_merging_a_delivery_again_changes_nothing(spark, awkward_dir, warehouse):
    once = to_multiset(
        modeling.merge_label_delivery(spark, awkward_dir, warehouse.root)
    )
    delivery = StagedData(spark, awkward_dir).lines("label_json")
    assert to_multiset(label_delivery.merge_delivery(warehouse, delivery)) == once
    assert warehouse.nested_staging.table("malformed_delivery_lines").count() == 8
    assert (
        to_multiset(
            label_delivery.merge_delivery(warehouse, create_lines_df(spark, []))
        )
        == once
    )


def test_merging_a_delivery_in_two_halves_equals_merging_it_whole(
    spark, awkward_dir, warehouse
):
    data = StagedData(spark, awkward_dir)
    label_delivery.overwrite_current_labels(warehouse, data.documents("label"))
    for half in ("line_id < 350", "line_id >= 350"):
        merged = label_delivery.merge_delivery(
            warehouse, data.lines("label_json").filter(half)
        )
    assert to_multiset(merged) == to_multiset(
        modeling.merge_label_delivery(spark, awkward_dir)
    )


def test_dashboards_show_a_reloaded_table(spark, sample_dir, warehouse):
    reports.publish_dashboard_views(spark, sample_dir, warehouse.root)
    modeled = warehouse.flat_modeled
    modeled.replace("artist", modeled.table("artist").filter("gender IS NULL").limit(3))
    genders = spark.table(warehouse.reporting.full_name("v_artist_genders"))
    assert genders.collect() == [(3, "nulls")]


@pytest.mark.parametrize(
    ("view", "plan"),
    {
        "v_artist_genders": reports.artist_genders,
        "v_ten_artist_cities": reports.top_start_cities,
        "v_most_recording_artists": reports.top_recording_artists,
        "v_classified_artists": reconciliation.classified_artists,
        "v_classified_labels": reconciliation.classified_labels,
        "v_shared_urls": reconciliation.shared_urls,
    }.items(),
)
def test_a_report_replaces_its_session_view(spark, empty_dir, awkward_dir, view, plan):
    plan(spark, empty_dir)
    assert to_multiset(plan(spark, awkward_dir)) == to_multiset(spark.table(view))
