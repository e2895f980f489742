"""Maintain a table of current labels from incremental deliveries.

``label_current`` has one row per label and an ``origin``: ``staged`` until the label is delivered,
then ``updated`` if its id was in the initial load and ``inserted`` otherwise. ``label_staged_ids``
holds all ids from the initial load, including those that fail the data quality filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import label_table, trusted
from linernotes.catalog.revisions import get_latest_documents
from linernotes.jobs.loading import ingest_delivery
from linernotes.storage.warehouse import Warehouse


def overwrite_current_labels(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Rebuild ``label_current`` from the staged documents."""
    modeled = warehouse.nested_modeled
    ids_df = staged_df.select(F.col("id.val").alias("label_id")).dropna().distinct()
    modeled.replace("label_staged_ids", ids_df)
    current_df = label_table(
        trusted(get_latest_documents(staged_df.drop("sublabels", "urls")))
    )
    return modeled.replace(
        "label_current", current_df.withColumn("origin", F.lit("staged"))
    )


def update_current_labels(warehouse: Warehouse, incoming_df: DataFrame) -> DataFrame:
    """Merge incoming documents into ``label_current``.

    Each label is upserted as a whole row, or deleted if it fails the data quality filter. The
    result for an id does not depend on its existing row, so the merge is idempotent.
    """
    modeled = warehouse.nested_modeled
    staged_ids_df = modeled.table("label_staged_ids").withColumn(
        "origin", F.lit("updated")
    )
    upserts_df = (
        label_table(trusted(incoming_df))
        .join(staged_ids_df, "label_id", "left")
        .fillna("inserted", ["origin"])
    )
    incoming_ids_df = incoming_df.select(F.col("id.val").alias("label_id"))
    unchanged_df = modeled.table("label_current").join(
        incoming_ids_df, "label_id", "left_anti"
    )
    return modeled.replace("label_current", unchanged_df.unionByName(upserts_df))


def merge_delivery(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Merge delivered JSON lines into ``label_current``, using the last document for each id."""
    incoming = ingest_delivery({"label_json": lines}, warehouse.nested_staging)
    return update_current_labels(warehouse, incoming["label"])
