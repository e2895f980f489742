"""Tests that tables are replaced atomically and scratch data is written to shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.concurrency import run_concurrently
from linernotes.errors import CatalogError, TableExistsError, TableNotFoundError
from linernotes.storage import filesystem
from linernotes.storage.scratch import materialize, scratch_folder, new_scratch_path
from linernotes.storage.warehouse import Warehouse


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    layer = warehouse.flat_modeled
    before = layer.create("numbers", spark.range(10))
    layer.replace("numbers", layer.table("numbers").filter("id < 3"))
    assert spark.table(layer.full_name("numbers")).count() == 3
    assert before.count() == 10
    assert layer.superseded_folders("numbers") == [f"{layer.folder}/numbers/v00000001"]


def test_create_raises_if_table_exists(spark, warehouse):
    warehouse.reporting.create("numbers", spark.range(1))
    with pytest.raises(TableExistsError):
        warehouse.reporting.create("numbers", spark.range(2))


def test_failed_write_preserves_previous_contents(spark, warehouse):
    layer = warehouse.flat_modeled
    failing_df = spark.range(100, numPartitions=4).filter(
        F.assert_true(F.col("id") != 99).isNull()
    )
    with pytest.raises(PySparkException):
        layer.replace("numbers", failing_df)
    with pytest.raises(TableNotFoundError):
        layer.table("numbers")
    layer.create("numbers", spark.range(5))
    with pytest.raises(PySparkException):
        layer.replace("numbers", failing_df)
    assert layer.table("numbers").count() == 5


def test_draft_commits_all_tables_together_on_exit(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "drafted")
    live_layer = warehouse.flat_modeled
    live_layer.replace("numbers", spark.range(1))
    with warehouse.draft() as draft:
        draft.flat_modeled.replace("numbers", spark.range(2))
        draft.reporting.replace("copy", draft.flat_modeled.table("numbers"))
        assert (
            spark.table(live_layer.full_name("numbers")).count()
            == live_layer.table("numbers").count()
            == 1
        )
        assert not warehouse.reporting.has_table("copy")
    assert spark.table(live_layer.full_name("numbers")).count() == 2
    assert (
        Warehouse(spark, str(tmp_path), "reopened").reporting.table("copy").count() == 2
    )


def test_failed_draft_is_not_visible_to_readers_or_later_drafts(spark, warehouse):
    warehouse.reporting.replace("numbers", spark.range(1))
    with pytest.raises(CatalogError), warehouse.draft() as draft:
        draft.reporting.replace("numbers", spark.range(2))
        raise CatalogError("The check failed.")
    with warehouse.draft() as draft:
        assert draft.reporting.table("numbers").count() == 1
    assert warehouse.reporting.table("numbers").count() == 1
    assert warehouse.reporting.superseded_folders("numbers") == []


def test_view_reflects_table_after_reload_and_schema_evolution(spark, warehouse):
    layer = warehouse.flat_modeled
    layer.replace("numbers", spark.range(2))
    query = f"SELECT count(id) n FROM {layer.full_name('numbers')}"
    warehouse.reporting.publish_view("total", query)
    for new_df in (spark.range(3), spark.range(4).withColumn("note", F.lit("new"))):
        layer.replace("numbers", new_df)
        assert (
            spark.table(warehouse.reporting.full_name("total")).first().n
            == new_df.count()
        )


def test_new_catalog_discovers_existing_tables(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    Warehouse(spark, root, "first_session").flat_staging.replace(
        "numbers", spark.range(7)
    )
    reopened_layer = Warehouse(spark, root, "later_session").flat_staging
    assert reopened_layer.table("numbers").count() == 7
    reopened_layer.replace("numbers", spark.range(8))
    assert reopened_layer.table("numbers").count() == 8


def test_declared_schema_determines_column_order_and_types(spark, warehouse):
    df = spark.createDataFrame(
        [("a", 1, "dropped")], "name string, id int, extra string"
    )
    stored = warehouse.reporting.replace(
        "t", df, StructType.fromDDL("id bigint, name string")
    )
    assert stored.dtypes == [("id", "bigint"), ("name", "string")]


def test_replace_raises_if_declared_column_is_missing(spark, warehouse):
    schema = StructType.fromDDL("id bigint, title string")
    with pytest.raises(PySparkException, match="title"):
        warehouse.reporting.replace("t", spark.range(1), schema)
    assert not warehouse.reporting.has_table("t")


def test_replace_does_not_overwrite_externally_created_table(spark, warehouse):
    layer = warehouse.reporting
    spark.range(3).write.saveAsTable(layer.full_name("theirs"))
    with pytest.raises(CatalogError, match="not written by this library"):
        layer.replace("theirs", spark.range(1))
    assert spark.table(layer.full_name("theirs")).count() == 3


def test_two_warehouses_cannot_share_a_name(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "live" / "taken_name")).reporting.replace(
        "t", spark.range(1)
    )
    with pytest.raises(CatalogError, match="belongs to"):
        Warehouse(spark, f"{tmp_path}/trial/taken_name").reporting.replace(
            "t", spark.range(2)
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_is_removed_on_failure_without_affecting_other_data(spark):
    other_df = materialize(spark.range(3))
    with pytest.raises(KeyError), scratch_folder(spark, "work") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise KeyError
    assert not filesystem.exists(spark, folder)
    assert other_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_new_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(CatalogError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
