"""Plans that reconcile the flat and nested catalogues."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.catalog import reconciliation, views
from linernotes.catalog.hierarchy import get_repaired_label_names
from linernotes.catalog.modeling import get_band_members
from linernotes.concurrency import run_concurrently
from linernotes.jobs import unified_artists
from linernotes.jobs.label_repair import repair_labels
from linernotes.jobs.publishing import publish_overlap
from linernotes.operators.sets import classify_overlap
from linernotes.plans.inputs import open_inputs
from linernotes.session import shuffle_partitions
from linernotes.storage.warehouse import Warehouse


def reconcile_catalogs(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the artist, label and URL comparison views, and count rows per overlap category.

    Shows how much each catalogue would gain from the other. The underlying tables are written
    first, so the three views remain available for row-level inspection.
    """
    inputs = open_inputs(spark, data_dir)
    warehouse = Warehouse(spark, out)
    flat_tables = {name: inputs.typed(name) for name in ("artist", "label", "url")}
    nested_tables = {
        name: inputs.modeled(name) for name in ("artist", "artist_url", "label_url")
    }
    run_concurrently(
        spark,
        partial(repair_labels, warehouse.nested_modeled, inputs.modeled("label")),
        partial(warehouse.flat_modeled.replace_all, flat_tables),
        partial(warehouse.nested_modeled.replace_all, nested_tables),
    )
    return publish_overlap(warehouse)


def build_unified_artists(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a unified table with one row per artist and attributes from both catalogues.

    A flat and a nested artist are merged only on a one-to-one name match, since a false merge is
    harder to undo than a missed one. ``status`` flags ambiguous matches for review.
    """
    inputs = open_inputs(spark, data_dir)
    flat_tables = (inputs.typed(name) for name in ("artist", "area", "recording"))
    documents = inputs.documents("artist")
    return unified_artists.build_unified_artists(
        Warehouse(spark, out), *flat_tables, documents
    )


def shared_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested person and band names that match a flat artist's name or sort name."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.find_shared_artist_names(
        inputs.typed("artist"), inputs.trusted("artist")
    )


def artist_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a name-based crosswalk from nested persons and bands to flat artists.

    The catalogues share no ids, so name and sort name are the only join keys. Ambiguous names yield
    multiple pairs, and ``matched_on`` records which name matched.
    """
    inputs = open_inputs(spark, data_dir)
    return reconciliation.build_artist_crosswalk(
        inputs.typed("artist"), inputs.trusted("artist")
    )


def classified_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify artist names as flat only, nested only or shared (view ``v_classified_artists``)."""
    inputs = open_inputs(spark, data_dir)
    members = reconciliation.extract_persons(inputs.trusted("artist"))
    return views.classified_artists().over(flat=inputs.typed("artist"), nested=members)


def unmatched_nested_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested band members whose id has no name match in the flat catalogue.

    Follows SQL ``NOT IN`` null semantics: if any matching document has a null id, the result is
    empty.
    """
    inputs = open_inputs(spark, data_dir)
    return reconciliation.find_unmatched_members(
        inputs.typed("artist"), inputs.trusted("artist")
    )


def artists_that_are_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flat artists whose name matches a band in the nested catalogue."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.count_bands(inputs.typed("artist"), inputs.trusted("artist"))


def _url_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    inputs = open_inputs(spark, data_dir)
    return {
        "url": inputs.typed("url"),
        "artist_url": reconciliation.extract_urls(
            get_band_members(inputs.trusted("artist")), "artist_id"
        ),
        "label_url": reconciliation.extract_urls(inputs.trusted("label"), "label_id"),
    }


def shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join flat URLs to the nested band members and labels listing them (view ``v_shared_urls``).

    This junction table supplies the URL ownership that the flat catalogue lacks.
    """
    return views.shared_urls(shuffle_partitions(spark)).over(
        **_url_tables(spark, data_dir)
    )


def shared_url_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links between flat URLs and nested owners; one URL may have multiple owners."""
    return views.shared_url_count().over(**_url_tables(spark, data_dir))


def near_shared_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that ``shared_urls`` misses because the URLs match only after normalization.

    Ignores case, scheme, ``www``, fragments, tracking query strings and trailing slashes.
    """
    inputs = open_inputs(spark, data_dir)
    artists = inputs.trusted("artist")
    labels = inputs.trusted("label")
    return reconciliation.find_equivalent_urls(inputs.typed("url"), artists, labels)


def classified_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify URLs as flat only, nested only or shared."""
    inputs = open_inputs(spark, data_dir)
    nested = reconciliation.url_listings(
        inputs.trusted("artist"), inputs.trusted("label")
    )
    flat = inputs.typed("url").select(F.col("link").alias("url"))
    return classify_overlap(
        flat, nested.select("url"), views.get_overlap_categories("URLs"), "domain"
    )


def url_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each flat URL to its nested owner, or mark it as unclaimed or contested.

    Unlike ``shared_urls``, this returns one row per URL and includes artists who are not in a band.
    """
    inputs = open_inputs(spark, data_dir)
    artists = inputs.trusted("artist")
    labels = inputs.trusted("label")
    return reconciliation.resolve_url_owners(inputs.typed("url"), artists, labels)


def shared_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return label names found in both catalogues, counting backfilled parents as nested labels."""
    inputs = open_inputs(spark, data_dir)
    nested = get_repaired_label_names(inputs.modeled("label"))
    return reconciliation.find_shared_label_names(inputs.typed("label"), nested)


def classified_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify label names as flat only, nested only or shared (view ``v_classified_labels``)."""
    inputs = open_inputs(spark, data_dir)
    nested = get_repaired_label_names(inputs.modeled("label"))
    return views.classified_labels().over(flat=inputs.typed("label"), nested=nested)


def label_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the label names in the union and the intersection of the two catalogues."""
    _, _, shared = views.get_overlap_categories("Labels")
    return classified_labels(spark, data_dir).agg(
        F.count("*").alias("n_labels"),
        F.count_if(F.col("domain") == shared).alias("n_shared"),
    )


def redundant_flat_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label names with multiple flat ids, and count their ids in the nested catalogue.

    A name with multiple flat ids but only one nested id is probably a duplicate entry.
    """
    inputs = open_inputs(spark, data_dir)
    return reconciliation.find_duplicate_labels(
        inputs.typed("label"), inputs.modeled("label")
    )


def label_urls_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link flat labels to flat URLs through the nested label with the same name."""
    inputs = open_inputs(spark, data_dir)
    return reconciliation.match_label_urls(
        inputs.typed("label"), inputs.typed("url"), inputs.trusted("label")
    )


def fuzzy_label_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Fuzzy-match label names across the catalogues and return their trigram similarity.

    Catches typos and case or whitespace differences that exact matching misses. Returns every pair
    at or above ``threshold``.
    """
    inputs = open_inputs(spark, data_dir)
    return reconciliation.find_similar_label_names(
        inputs.typed("label"), inputs.modeled("label"), threshold
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many artist names, label names and URLs the catalogues share.

    Intersects sketches instead of joining rows, to check if a full reconciliation is worthwhile.
    """
    inputs = open_inputs(spark, data_dir)
    flat_tables = (inputs.typed(name) for name in ("artist", "label", "url"))
    return reconciliation.estimate_catalog_overlap(
        *flat_tables, inputs.trusted("artist"), inputs.trusted("label")
    )
