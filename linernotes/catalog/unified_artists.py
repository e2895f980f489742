"""Entity resolution for artists across both catalogues, merging only unambiguous name matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import trusted
from linernotes.functions.arrays import element_count
from linernotes.operators.joins import lookup_join
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.versions import latest_per_key
from linernotes.storage.scratch import materialize

_PAIR_COLUMNS = ["flat_id", "nested_id"]


def build_flat_profiles(
    artist: DataFrame, area: DataFrame, recording: DataFrame
) -> DataFrame:
    """Return the names, area and distinct recording count of each typed flat artist."""
    counts = recording.groupBy("artist_id").agg(
        F.count_distinct("rec_id").alias("n_recordings")
    )
    return (
        artist.join(area.select("area_id", "area_name"), "area_id", "left")
        .select("artist_id", "artist_name", "sort_name", "area_name")
        .join(counts, "artist_id", "left")
        .fillna(0, "n_recordings")
        .withColumnRenamed("artist_id", "flat_id")
    )


def build_nested_profiles(documents: DataFrame) -> DataFrame:
    """Return the names and distinct band and URL counts from each id's latest trusted document."""

    def count_distinct_elements(path: str) -> Column:
        return element_count(F.array_distinct(F.array_compact(path)))

    profiles = flatten_fields(
        trusted(documents).filter(F.isnotnull("id.val")),
        nested_id="id.val",
        doc_no="doc_no",
        nested_name="name.val",
        real_name="realname.val",
        n_bands=count_distinct_elements("groups.name.zid"),
        n_urls=count_distinct_elements("urls.url.val"),
    )
    return latest_per_key(profiles, ["nested_id"], ["doc_no"]).drop("doc_no")


def _spellings(
    profiles: DataFrame, is_flat: bool, key: str, *name_columns: str
) -> DataFrame:
    spelling = F.explode(F.array_distinct(F.array(*name_columns)))
    exploded = flatten_fields(
        profiles, is_flat=F.lit(is_flat), id=key, spelling=spelling
    )
    return exploded.filter(F.col("spelling") != "")


def find_unique_candidates(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Return ``(is_flat, id, partner)`` for each artist with a name match in the other catalogue.

    ``partner`` is the candidate's id if it is unique, otherwise null. Uniqueness is checked by
    comparing the min and max id, so each name aggregates to four ids, avoiding a many-to-many join.
    """
    spellings = _spellings(flat, True, "flat_id", "artist_name", "sort_name").union(
        _spellings(nested, False, "nested_id", "nested_name", "real_name")
    )
    id_bounds = spellings.groupBy("spelling", (~F.col("is_flat")).alias("is_flat")).agg(
        F.min("id").alias("least"), F.max("id").alias("greatest")
    )
    min_id, max_id = F.min("least"), F.max("greatest")
    return (
        lookup_join(spellings, id_bounds, ["spelling", "is_flat"])
        .groupBy("is_flat", "id")
        .agg(F.when(min_id == max_id, min_id).alias("partner"))
    )


def unify_artist_profiles(flat: DataFrame, nested: DataFrame) -> DataFrame:
    """Merge :func:`build_flat_profiles` and :func:`build_nested_profiles` into one row per artist.

    Two artists are candidates if any of their non-empty names match exactly. They share one row,
    with ``status`` set to ``merged``, if each is the other's only candidate. Other artists are
    ``ambiguous`` if they have candidates, else ``unmatched``, and have null for the missing side.
    """
    candidates = materialize(find_unique_candidates(flat, nested))
    flat_matches = flatten_fields(
        candidates.filter("is_flat"), flat_id="id", nested_id="partner"
    )
    nested_matches = flatten_fields(
        candidates.filter("NOT is_flat"), nested_id="id", flat_id="partner"
    )
    mutual_matches = flat_matches.join(nested_matches, _PAIR_COLUMNS)

    def with_status(
        profiles: DataFrame, matches: DataFrame, key: str, other_key: str
    ) -> DataFrame:
        status = F.when(F.isnull(other_key), "ambiguous").otherwise("merged")
        statuses = (
            matches.select(key)
            .join(mutual_matches, key, "left")
            .withColumn("status", status)
        )
        return profiles.join(statuses, key, "left").fillna("unmatched", "status")

    flat_side = with_status(flat, flat_matches, "flat_id", "nested_id")
    nested_side = with_status(nested, nested_matches, "nested_id", "flat_id")
    return flat_side.join(nested_side, [*_PAIR_COLUMNS, "status"], "full").select(
        *_PAIR_COLUMNS,
        "status",
        F.coalesce("artist_name", "nested_name").alias("artist_name"),
        "area_name",
        "n_recordings",
        "real_name",
        "n_bands",
        "n_urls",
    )
