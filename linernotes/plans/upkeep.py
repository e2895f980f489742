"""Warehouse maintenance plans: refreshes, repairs, extracts and snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.catalog import enrichment, views
from linernotes.catalog.revisions import get_latest_documents
from linernotes.concurrency import run_concurrently
from linernotes.jobs.key_repair import repair_keys
from linernotes.jobs.nested_catalog import build_from_documents
from linernotes.jobs.publishing import publish
from linernotes.jobs.refreshing import refresh_catalog
from linernotes.operators.cleaning import cleaning_stages
from linernotes.operators.integrity import audit_row_counts
from linernotes.operators.sets import union_with_source
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import ALBUM_GROUP_TYPE, LOOKUP_TABLES, ENTITIES
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.sources.deliveries import FEEDS
from linernotes.storage.snapshots import snapshot_stages
from linernotes.storage.warehouse import Warehouse

_GAZETTEER_SCHEMA = "place_id long, place_name string, latitude double, longitude double, begin_date date"


def refresh_nested_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write both catalogs, apply the JSON and XML delivery, and list added and removed view rows.

    The latest document per id is kept regardless of data quality, with delivered documents
    replacing staged ones. The views come from ``reconcile_catalogs``, so the diff shows whether a
    delivery reduced the differences between the catalogs.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    delivery = {feed: inputs.lines(feed) for feed in FEEDS}
    flat_tables = {name: inputs.typed(name) for name in ("artist", "label", "url")}
    documents = {
        kind: get_latest_documents(inputs.documents(kind)) for kind in DOCUMENT_SCHEMAS
    }
    run_concurrently(
        spark,
        partial(warehouse.flat_modeled.replace_all, flat_tables),
        partial(build_from_documents, warehouse, documents),
    )
    return refresh_catalog(warehouse, delivery)


def repair_flat_keys(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the flat entities with unique ids and no dangling foreign keys, and log the repairs.

    Overlapping loads create duplicate ids that fan out joins, and missing parents make joins drop
    rows. Deduplication keeps the most recently updated row per id, or the last line for archived
    dumps. Dangling foreign keys are set to null. The source tables are not modified.
    """
    inputs = open_inputs(spark, data_dir)
    entities = {name: inputs.versions(name) for name in ENTITIES}
    lookup_tables = {name: inputs.typed(name) for name in LOOKUP_TABLES}
    return repair_keys(Warehouse(spark, out), entities, lookup_tables)


def stage_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Copy documents to the nested staging layer, creating it if needed, and return row counts."""
    inputs = open_inputs(spark, data_dir)
    staging_layer = Warehouse(spark, out).nested_staging.listed()
    documents = {kind: inputs.documents(kind) for kind in DOCUMENT_SCHEMAS}
    return audit_row_counts(staging_layer.replace_all(documents))


def stored_places(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Read the typed place table through the Spark catalog, creating the table if needed."""
    modeled_layer = Warehouse(spark, out).flat_modeled
    if not modeled_layer.has_table("place"):
        modeled_layer.create("place", open_inputs(spark, data_dir).typed("place"))
    return spark.table(modeled_layer.register("place"))


def extract_albums(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write album release groups to a new table; fail if the table already exists."""
    release_groups_df = open_inputs(spark, data_dir).typed("release_group")
    albums_df = release_groups_df.filter(F.col("rel_gr_type") == ALBUM_GROUP_TYPE).drop(
        "rel_gr_type"
    )
    return Warehouse(spark, out).reporting.create("album", albums_df)


def deduplicate_urls(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Overwrite the typed URL table with its distinct rows, creating it first if needed."""
    modeled_layer = Warehouse(spark, out).flat_modeled
    if not modeled_layer.has_table("url"):
        modeled_layer.create("url", open_inputs(spark, data_dir).typed("url"))
    return modeled_layer.replace("url", modeled_layer.table("url").distinct())


def store_gazetteer(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each place's name, coordinates and opening date using an explicit schema."""
    places_df = open_inputs(spark, data_dir).typed("place")
    enriched_df = enrichment.with_dates(enrichment.with_coordinates(places_df))
    schema = StructType.fromDDL(_GAZETTEER_SCHEMA)
    return Warehouse(spark, out).reporting.replace("gazetteer", enriched_df, schema)


def snapshot_area_cleaning(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Snapshot areas as JSON at each cleaning stage; return their type and ended flag by stage."""
    staged_df = open_inputs(spark, data_dir).raw("area")
    stages = cleaning_stages(staged_df, ENTITIES["area"].modeled_schema)
    snapshot_dir = snapshot_stages(
        stages, f"{Warehouse(spark, out).snapshot_folder}/area"
    )
    read_schema = "area_id bigint, area_type string, ended string"
    return union_with_source(
        {
            stage: spark.read.json(f"{snapshot_dir}/{stage}", read_schema)
            for stage in stages
        },
        "stage",
    )


def publish_start_cities(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the typed artist and area tables, and publish only the top start cities view."""
    inputs = open_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    modeled_layer = warehouse.flat_modeled
    modeled_layer.replace_all({name: inputs.typed(name) for name in ("artist", "area")})
    view = views.top_start_cities()
    return publish(
        warehouse, view, artist=(modeled_layer, "artist"), area=(modeled_layer, "area")
    )
