"""Reconcile artists, labels and URLs between the flat and nested catalogues.

Strings are matched exactly unless a function says otherwise, and nulls never match.
Both sides are deduplicated before they are joined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import get_band_members, extract_band_mentions
from linernotes.functions.text import trigram_set
from linernotes.functions.urls import normalize_url
from linernotes.operators.joins import any_key_join, fanout_join, lookup_join, not_in
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.sets import union_with_source
from linernotes.operators.similarity import jaccard_join
from linernotes.operators.sketches import estimate_overlap
from linernotes.storage.scratch import materialize, materialize_all


def extract_persons(artists: DataFrame) -> DataFrame:
    """Return ``(name, id)`` for each band member's document, using the real name."""
    return flatten_fields(get_band_members(artists), name="realname.val", id="id.val")


def extract_urls(documents: DataFrame, id_column: str) -> DataFrame:
    """Return ``(url, <id_column>)`` for each URL listed in a document."""
    return flatten_fields(
        documents, url=F.explode("urls.url.val"), **{id_column: "id.val"}
    )


def url_listings(artists: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(url_type, url, nested_id)`` for the URLs of band members and labels."""
    owners = {"Artist": get_band_members(artists), "Label": labels}
    urls_by_type = {
        url_type: extract_urls(df, "nested_id") for url_type, df in owners.items()
    }
    return union_with_source(urls_by_type, "url_type")


def _extract_nested_names(artists: DataFrame) -> DataFrame:
    names = union_with_source(
        {"person": extract_persons(artists), "band": extract_band_mentions(artists)},
        "kind",
    )
    return names.toDF("kind", "nested_name", "nested_id").filter(
        F.isnotnull("nested_name")
    )


def find_shared_artist_names(flat_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the nested person and band names that match a flat artist's name or sort name."""
    flat_names = F.explode(F.array("artist_name", "sort_name")).alias("nested_name")
    nested_names = (
        _extract_nested_names(artists).select("nested_name", "kind").distinct()
    )
    return nested_names.join(
        flat_artist.select(flat_names).distinct(), "nested_name", "left_semi"
    )


def build_artist_crosswalk(flat_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Map nested person and band ids to flat artist ids by matching on name or sort name."""
    name_columns = ["artist_name", "sort_name"]
    flat = flat_artist.select(F.col("artist_id").alias("flat_id"), *name_columns)
    pairs = any_key_join(
        _extract_nested_names(artists).distinct(), flat, "nested_name", name_columns
    )
    name_match, sort_name_match = (
        F.col(column) == F.col("nested_name") for column in name_columns
    )
    matched_on = (
        F.when(name_match & sort_name_match, "both")
        .when(name_match, "name")
        .otherwise("sort_name")
    )
    return pairs.withColumn("matched_on", matched_on).select(
        "kind", "nested_id", "nested_name", "flat_id", "matched_on"
    )


def find_unmatched_members(flat_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Return band members whose id has no flat artist name match, with NOT IN null semantics."""
    members = (
        extract_persons(artists)
        .select(F.col("id").alias("nested_id"), "name")
        .distinct()
    )
    flat_names = flat_artist.select(F.col("artist_name").alias("name")).distinct()
    return not_in(
        members, lookup_join(members, flat_names, ["name"], "left_semi"), "nested_id"
    )


def count_bands(flat_artist: DataFrame, artists: DataFrame) -> DataFrame:
    """Count all flat artists, those matching a nested band name, and the distinct matched names."""
    names = union_with_source(
        {
            "flat": flat_artist.select("artist_name"),
            "band": extract_band_mentions(artists).select("name"),
        },
        "source",
    )
    name_stats = names.groupBy("artist_name").agg(
        F.count_if(F.col("source") == "flat").alias("n_flat"),
        F.bool_or(F.col("source") == "band").alias("is_band"),
    )
    is_match = F.col("is_band") & F.isnotnull("artist_name") & (F.col("n_flat") > 0)
    return name_stats.agg(
        F.sum("n_flat").alias("n_artists"),
        F.sum(F.when(is_match, F.col("n_flat"))).alias("n_bands"),
        F.count_if(is_match).alias("n_band_names"),
    ).fillna(0)


def resolve_url_owners(
    flat_url: DataFrame, artists: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count the artists and labels listing each flat URL, and set its owner if exactly one does."""

    def extract_candidates(documents: DataFrame) -> DataFrame:
        candidates = flatten_fields(
            documents,
            link=F.explode("urls.url.val"),
            owner_id="id.val",
            owner_name="name.val",
            doc_no="doc_no",
        )
        return candidates.dropna(subset=["link", "owner_id"])

    owner_columns = ["owner_type", "owner_id", "owner_name"]
    owners_per_url = (
        union_with_source(
            {
                "Artist": extract_candidates(artists),
                "Label": extract_candidates(labels),
            },
            "owner_type",
        )
        .groupBy("link", "owner_type", "owner_id")
        .agg(F.max_by("owner_name", "doc_no").alias("owner_name"))
        .groupBy("link")
        .agg(
            F.count_if(F.col("owner_type") == "Artist").alias("n_artists"),
            F.count_if(F.col("owner_type") == "Label").alias("n_labels"),
            *(
                F.when(F.count("*") == 1, F.max(column)).alias(column)
                for column in owner_columns
            ),
        )
    )
    return (
        lookup_join(flat_url.distinct(), owners_per_url, ["link"], "left")
        .select("url_id", "link", "n_artists", "n_labels", *owner_columns)
        .fillna(0, ["n_artists", "n_labels"])
    )


def find_equivalent_urls(
    flat_url: DataFrame, artists: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return pairs of flat and nested URLs that differ as strings but match after normalization."""

    def key_by_normalized_url(df: DataFrame, url_column: str) -> DataFrame:
        return (
            df.dropna(subset=url_column)
            .distinct()
            .withColumn("page", normalize_url(F.col(url_column)))
        )

    flat, nested = materialize_all(
        key_by_normalized_url(
            flatten_fields(flat_url, flat_id="url_id", flat_url="link"), "flat_url"
        ),
        key_by_normalized_url(
            url_listings(artists, labels).withColumnRenamed("url", "nested_url"),
            "nested_url",
        ),
    )
    return (
        fanout_join(flat.filter(F.col("page") != ""), nested, ["page"])
        .filter(F.col("flat_url") != F.col("nested_url"))
        .select("flat_id", "flat_url", "url_type", "nested_id", "nested_url")
    )


def find_shared_label_names(
    flat_label: DataFrame, nested_label: DataFrame
) -> DataFrame:
    """Return the label names present in both catalogues."""
    flat, nested = (
        df.select("label_name").distinct() for df in (flat_label, nested_label)
    )
    return nested.join(flat, "label_name", "left_semi").toDF("nested_label_name")


def find_duplicate_labels(flat_label: DataFrame, nested_label: DataFrame) -> DataFrame:
    """Return label names with multiple flat ids, and the number of nested ids for each name."""
    duplicates = (
        flat_label.filter(F.isnotnull("label_name"))
        .groupBy("label_name")
        .agg(
            F.count("*").alias("n_flat_ids"), F.min("label_id").alias("first_label_id")
        )
        .filter(F.col("n_flat_ids") > 1)
    )
    nested_counts = nested_label.groupBy("label_name").agg(
        F.count_distinct("label_id").alias("n_nested_ids")
    )
    return duplicates.join(nested_counts, "label_name", "left").fillna(
        0, ["n_nested_ids"]
    )


def match_label_urls(
    flat_label: DataFrame, flat_url: DataFrame, labels: DataFrame
) -> DataFrame:
    """Match flat labels to the flat URLs listed by a nested label of the same name.

    Unmatched names and URLs are filtered out first, so neither fan-out join produces rows that are
    later discarded. Both joins spread hot keys (popular URLs or common names) across all tasks.
    """
    flat = flat_label.select("label_id", "label_name")
    names = (
        flatten_fields(labels, nested_id="id.val", label_name="name.val")
        .dropna()
        .distinct()
    )
    names = materialize(
        lookup_join(
            names, flat.select("label_name").distinct(), ["label_name"], "left_semi"
        )
    )
    nested_urls = (
        extract_urls(labels, "nested_id").dropna().join(names, "nested_id", "left_semi")
    )
    url_lookup = flat_url.select("url_id", F.col("link").alias("url"))
    matched_urls = materialize(
        fanout_join(nested_urls.distinct(), url_lookup.distinct(), ["url"])
    )
    return fanout_join(
        matched_urls.join(names, "nested_id"), flat, ["label_name"]
    ).select("label_id", "label_name", "nested_id", "url_id", "url")


def find_similar_label_names(
    flat_label: DataFrame, nested_label: DataFrame, threshold: float
) -> DataFrame:
    """Fuzzy-match non-identical flat and nested label names by trigram Jaccard similarity."""
    flat, nested = (
        df.select("label_name")
        .dropna()
        .distinct()
        .withColumn("trigrams", trigram_set(F.col("label_name")))
        for df in (flat_label, nested_label)
    )
    pairs = jaccard_join(flat, nested, threshold).toDF(
        "flat_name", "nested_name", "similarity"
    )
    return pairs.filter(F.col("flat_name") != F.col("nested_name"))


def estimate_catalog_overlap(
    flat_artist: DataFrame,
    flat_label: DataFrame,
    flat_url: DataFrame,
    artists: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Estimate distinct artist name, label name and URL counts in each, any and both catalogues."""
    subjects = {
        "artist": (
            flat_artist.select("artist_name"),
            extract_persons(artists).select("name"),
        ),
        "label": (flat_label.select("label_name"), labels.select("name.val")),
        "url": (flat_url.select("link"), url_listings(artists, labels).select("url")),
    }
    estimates = {subject: estimate_overlap(*dfs) for subject, dfs in subjects.items()}
    return union_with_source(estimates, "subject").toDF(
        "subject", "n_flat", "n_nested", "n_union", "n_shared"
    )
