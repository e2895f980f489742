"""End-to-end CLI tests, from synthetic source files to published reports."""

import json

import pytest

from linernotes.catalog.views import classified_labels
from linernotes.cli import main
from linernotes.jobs.publishing import publish
from linernotes.schemas.flat import FLAT_TABLES
from linernotes.storage.warehouse import Warehouse
from tests.helpers import to_multiset
from tests.made_up_data import format_dump_line

DUMP_ROWS = {
    "area": [{"area_id": 5, "area_name": "Harbour Town", "area_type": 3, "ended": "f"}],
    "area_type": [{"code": 3, "name": "City"}],
    "artist": [
        {"artist_id": 2, "artist_name": "Ada Reed", "begin_area_id": 5, "gender": 2},
        {
            "artist_id": 3,
            "artist_name": "Blue Hour",
            "begin_area_id": 5,
            "area_id": 404,
        },
    ],
    "gender": [{"code": 1, "name": "Male"}, {"code": 2, "name": "Female"}],
    "label": [{"label_id": 1, "label_name": "Lost Parent"}],
    "recording": [{"rec_id": 1, "artist_id": 2}, {"rec_id": 1, "artist_id": 2}],
    "url": [{"url_id": 9, "link": "https://ada.example/"}],
}
ARTIST_XML = (
    '<artist><id>7</id><realname>Ada Reed</realname><groups><name id="8">Blue Hour</name></groups>'
    "<urls><url>https://ada.example/</url></urls></artist>\n<artist><id>cut"
)


def make_label_json_line(label_id, name, **extra_fields):
    return (
        json.dumps({"id": {"Val": label_id}, "name": {"Val": name}, **extra_fields})
        + "\n"
    )


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def run_and_read_result(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*map(str, args), "--save", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_and_read_result


@pytest.fixture(scope="module")
def dumps(tmp_path_factory):
    dump_dir = tmp_path_factory.mktemp("dumps")
    for table in FLAT_TABLES:
        lines = (format_dump_line(table, row) for row in DUMP_ROWS.get(table, []))
        (dump_dir / f"{table}.tsv").write_text("".join(lines))
    (dump_dir / "area-2.tsv").write_text(
        format_dump_line("area", {"area_id": 6}) + "broken\n" * 101
    )
    return dump_dir


@pytest.fixture(scope="module")
def built(run, dumps, tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("files")
    warehouse_dir = tmp_path_factory.mktemp("music")
    (source_dir / "artists.xml").write_text(ARTIST_XML)
    (source_dir / "labels.json").write_text(
        make_label_json_line(4, "First Name")
        + make_label_json_line(4, "Tide", parentLabel={"Val": "Lost Parent"})
    )
    run("convert-xml", "artist", source_dir / "artists.xml", "--to", source_dir)
    run("build-flat", dumps, "--warehouse", warehouse_dir)
    nested_args = [
        "--artists",
        source_dir / "artist",
        "--labels",
        source_dir / "labels.json",
    ]
    run("build-nested", *nested_args, "--warehouse", warehouse_dir)
    return warehouse_dir


def test_build_flat_rejects_malformed_file_and_writes_audits(spark, built):
    warehouse = Warehouse(spark, str(built))
    (rejected_file,) = (
        warehouse.flat_staging.table("load_report").filter("NOT accepted").collect()
    )
    assert rejected_file.file_name.endswith("area-2.tsv")
    assert to_multiset(
        warehouse.flat_modeled.table("area").select("area_id", "ended")
    ) == to_multiset([(5, False)])
    pk_violations_df = warehouse.flat_modeled.table("primary_key_audit").filter(
        "NOT is_key"
    )
    assert [row.table_name for row in pk_violations_df.collect()] == ["recording"]
    fk_violations_df = warehouse.flat_modeled.table("foreign_key_audit").filter(
        "n_orphans > 0"
    )
    assert fk_violations_df.collect() == [("artist", "area_id", "area", 2, 1, 1)]


def test_build_flat_is_idempotent(run, dumps, built):
    summary_df = run("build-flat", dumps, "--warehouse", built)
    assert to_multiset(summary_df.select("table_name", "n_rows")) == to_multiset(
        (table, len(DUMP_ROWS.get(table, []))) for table in FLAT_TABLES
    )


def test_flat_and_nested_builds_write_all_audits(spark, built):
    warehouse = Warehouse(spark, str(built))
    assert warehouse.flat_modeled.table("unused_code_audit").collect() == [
        ("gender", 1, "Male")
    ]
    nested = warehouse.nested_modeled
    pk_violations_df = nested.table("primary_key_audit").filter("NOT is_key")
    assert [row.candidate for row in pk_violations_df.collect()] == ["label.label_id"]
    assert nested.table("foreign_key_audit").count() == 6
    assert nested.table("label_final_link_audit").filter("n_orphans > 0").isEmpty()


def test_reloading_one_dump_preserves_other_reports(spark, run, built, tmp_path):
    (tmp_path / "work.tsv").write_text(
        format_dump_line("work", {"work_id": 1}) * 2 + "broken\n"
    )
    summary_df = run("build-flat", tmp_path, "--only", "work", "--warehouse", built)
    assert summary_df.select("table_name", "n_rows", "is_key").collect() == [
        ("work", 2, False)
    ]
    warehouse = Warehouse(spark, str(built))
    malformed_counts_df = (
        warehouse.flat_staging.table("malformed_lines").groupBy("feed").count()
    )
    assert dict(malformed_counts_df.collect()) == {"area": 101, "work": 1}
    assert (
        warehouse.flat_staging.table("load_report").filter("NOT accepted").count() == 1
    )
    assert warehouse.flat_modeled.table("primary_key_audit").count() == len(FLAT_TABLES)


def test_build_flat_fails_on_missing_dump(spark, tmp_path, capsys):
    assert (
        main(["build-flat", str(tmp_path), "--warehouse", str(tmp_path / "unbuilt")])
        == 1
    )
    assert "holds no dump of area" in capsys.readouterr().err


def test_missing_tables_and_invalid_values_are_reported(
    spark, awkward_dir, tmp_path, capsys
):
    assert main(["run", "top_start_cities", str(tmp_path)]) == 1
    assert "flat_artist.parquet" in capsys.readouterr().err
    assert main(["run", "clean_artist", awkward_dir, "strict=true"]) == 1
    assert "artist holds values that are not integers" in capsys.readouterr().err


def test_publishes_views_over_both_catalogues(run, built):
    dashboards_df = run("publish-dashboards", "--warehouse", built)
    assert ("v_ten_artist_cities", "Harbour Town", 2) in dashboards_df.collect()
    overlap_df = run("publish-overlap", "--warehouse", built)
    counts_df = overlap_df.filter("category <> 'Total' AND n_rows > 0")
    assert dict(counts_df.select("category", "n_rows").collect()) == {
        "Flat Artists Only": 1,
        "Shared Artists": 1,
        "Nested Labels Only": 2,
        "Shared Labels": 1,
        "Artist": 1,
    }


def test_plans_run_on_built_warehouse(run, built):
    assert run("run", "top_start_cities", built, "k=1").collect() == [
        ("Harbour Town", 2)
    ]
    assert run("run", "label_roots", built).collect() == [(4, 4, "Tide", 0, False)]
    assert run("run", "stream_artist_recording_counts", built).collect() == [
        (2, "Ada Reed", 1)
    ]


def test_merge_labels_upserts_in_file_order(spark, run, built, tmp_path):
    (tmp_path / "day-1.json").write_text(
        make_label_json_line(4, "Ebb") + make_label_json_line(6, "Early") * 50
    )
    (tmp_path / "day-2.json").write_text(make_label_json_line(6, "Late"))
    run("merge-labels", tmp_path, "--warehouse", built)
    current_df = Warehouse(spark, str(built)).nested_modeled.table("label_current")
    assert to_multiset(
        current_df.select("label_id", "label_name", "origin")
    ) == to_multiset([(4, "Ebb", "updated"), (6, "Late", "inserted")])


def test_merged_labels_propagate_downstream_before_and_after_rebuild(
    spark, run, tmp_path
):
    warehouse_dir = tmp_path / "merging"
    warehouse = Warehouse(spark, str(warehouse_dir))

    def write_source_file(name, *lines):
        (tmp_path / name).write_text("".join(lines))
        return tmp_path / name

    def build_nested(labels_path):
        run(
            "build-nested",
            "--artists",
            write_source_file("none"),
            "--labels",
            labels_path,
            "--warehouse",
            warehouse_dir,
        )

    def assert_downstream_label_names(*expected):
        output_dfs = [
            warehouse.nested_modeled.table("label_final").select("label_name"),
            warehouse.nested_modeled.table("label_current").select("label_name"),
            spark.table(warehouse.reporting.full_name("v_classified_labels")).select(
                "label_name"
            ),
            run("run", "label_roots", warehouse_dir).select("root_name"),
        ]
        assert [to_multiset(df) for df in output_dfs] == [
            to_multiset(zip(expected))
        ] * len(output_dfs)

    build_nested(
        write_source_file(
            "first",
            make_label_json_line(1, "Old"),
            make_label_json_line(2, "Wrong"),
            make_label_json_line(3, "Kept"),
        )
    )
    label_source = (warehouse.nested_modeled, "label_final")
    publish(warehouse, classified_labels(), flat=label_source, nested=label_source)
    deletion_line = make_label_json_line(
        2, "Wrong", data_quality={"Val": "Entirely Incorrect"}
    )
    changes_path = write_source_file(
        "changes",
        make_label_json_line(1, "New"),
        deletion_line,
        make_label_json_line(4, "Added"),
    )
    run("merge-labels", changes_path, "--warehouse", warehouse_dir)
    assert_downstream_label_names("New", "Kept", "Added")
    build_nested(write_source_file("second", make_label_json_line(5, "Rebuilt")))
    run("merge-labels", changes_path, "--warehouse", warehouse_dir)
    assert_downstream_label_names("New", "Rebuilt", "Added")


def test_stream_joins_incoming_urls_to_catalogue(spark, run, built, tmp_path):
    batch_df = spark.createDataFrame(
        [(11, "https://ada.example/")], "url_id bigint, link string"
    )
    for _ in range(2):
        batch_df.write.mode("append").parquet(str(tmp_path))
        links_df = run("stream", "url_links", tmp_path, "--warehouse", built)
        assert links_df.collect() == [("https://ada.example/", 11, 7, "Artist")]


def test_reload_flat_accepts_any_file_name_and_updates_status(run, built, tmp_path):
    (tmp_path / "concerts.txt").write_text(
        format_dump_line("event", {"event_id": 1, "event_type": 4})
    )
    status_df = run(
        "reload-flat", "event", tmp_path / "concerts.txt", "--warehouse", built
    )
    assert ("event", 1, 1, 0, 0, 1, None) in status_df.collect()
    assert to_multiset(run("flat-status", "--warehouse", built)) == to_multiset(
        status_df
    )


def test_repairs_keys_and_unifies_artists_in_built_warehouse(run, built):
    repair_log_df = run("run", "repair_flat_keys", built, f"out={built}")
    assert to_multiset(
        [("recording", 1, 1, None, ""), ("artist", 3, 0, None, "area_id")]
    ) <= to_multiset(repair_log_df)
    unified_df = run("run", "build_unified_artists", built, f"out={built}")
    assert to_multiset(unified_df.select("flat_id", "nested_id")) == to_multiset(
        [(2, 7), (3, None)]
    )


def test_refresh_nested_applies_json_and_xml_in_file_order(run, built, tmp_path):
    (tmp_path / "day-1.json").write_text(
        make_label_json_line(20, "Early") + make_label_json_line(21, "Only")
    )
    (tmp_path / "day-2.xml").write_text("<label><id>20</id><name>Dusk</name></label>\n")
    changes_df = run("refresh-nested", "--labels", tmp_path, "--warehouse", built)
    assert to_multiset(changes_df.select("change", "value")) == to_multiset(
        [("added", "Dusk"), ("added", "Only")]
    )


def test_lists_plans_and_rejects_invalid_arguments(capsys):
    assert main(["plans"]) == 0
    assert "top_start_cities" in capsys.readouterr().out
    for args in (
        ["no_such_plan", "data"],
        ["top_start_cities", "data", "size=3"],
        ["clean_area", "data", "snapshot=true"],
    ):
        with pytest.raises(SystemExit):
            main(["run", *args])


def test_describe_prints_plan_options(capsys):
    assert main(["describe", "long_recordings"]) == 0
    assert capsys.readouterr().out.endswith("Options: area_id=38 factor=2\n")
