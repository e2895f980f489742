"""Plans that normalize nested documents into relational tables.

Each ``model_*`` plan overwrites one table, checks its key and returns the written rows.
"""

from pyspark.sql import DataFrame, SparkSession

from linernotes.catalog import modeling
from linernotes.jobs import label_delivery
from linernotes.jobs.loading import write_clean_documents
from linernotes.jobs.nested_catalog import model_table
from linernotes.jobs.storing import store_checked
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.sets import union_with_source
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.storage.warehouse import Warehouse


def drop_incorrect_documents(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and list the artist and label documents that pass the quality filter.

    Documents that editors rated entirely incorrect are dropped because they would corrupt every
    downstream table. Unrated documents are kept.
    """
    inputs = open_inputs(spark, data_dir)
    staged = {kind: inputs.documents(kind) for kind in DOCUMENT_SCHEMAS}
    trusted_by_kind = {
        kind: flatten_fields(
            documents,
            doc_no="doc_no",
            id="id.val",
            name="name.val",
            data_quality="data_quality.val",
        )
        for kind, documents in write_clean_documents(
            staged, Warehouse(spark, out).nested_staging
        ).items()
    }
    return union_with_source(trusted_by_kind, "kind")


def _build_model_table(
    name: str, kind: str, spark: SparkSession, data_dir: str, out: str | None
) -> DataFrame:
    documents = open_inputs(spark, data_dir).trusted(kind)
    return model_table(Warehouse(spark, out).nested_modeled, name, documents)


def model_label(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per label document."""
    return _build_model_table("label", "label", spark, data_dir, out)


def model_sublabel(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the junction table between labels and the sublabels they list."""
    return _build_model_table("sublabel", "label", spark, data_dir, out)


def model_label_url(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per label URL, with a surrogate key."""
    return _build_model_table("label_url", "label", spark, data_dir, out)


def model_artist(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per band membership, with a surrogate key."""
    return _build_model_table("artist", "artist", spark, data_dir, out)


def model_artist_url(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per artist, band and URL."""
    return _build_model_table("artist_url", "artist", spark, data_dir, out)


def model_aliases(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per artist, band and alias."""
    return _build_model_table("aliases", "artist", spark, data_dir, out)


def model_variations(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write one row per artist, band and name variation."""
    return _build_model_table("variations", "artist", spark, data_dir, out)


def model_band(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the bands that artists list, then overwrite the table with its deduplicated rows.

    The source has no band table; each member repeats the band's name and id. A band with two
    spellings keeps two rows.
    """
    modeled = Warehouse(spark, out).nested_modeled
    artists = open_inputs(spark, data_dir).trusted("artist")
    band_mentions = modeled.replace("band", modeling.extract_band_mentions(artists))
    return store_checked(modeled, "band", band_mentions.distinct(), "id").rows


def canonical_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per band id, with the most common spelling among its members.

    Joining this on ``id`` avoids the fan-out of the band table, which keeps every spelling.
    """
    return modeling.get_canonical_bands(open_inputs(spark, data_dir).trusted("artist"))


def merge_label_delivery(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the staged labels, then apply upserts and deletes from the JSON delivery.

    The latest document for each id replaces the whole record, or deletes it if the document fails
    the quality filter. ``origin`` records the merge outcome for each remaining label.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    label_delivery.overwrite_current_labels(warehouse, inputs.documents("label"))
    return label_delivery.merge_delivery(warehouse, inputs.lines("label_json"))
