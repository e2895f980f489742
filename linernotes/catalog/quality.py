"""Data quality checks for duplicates and invalid dates, which key audits only count or miss."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.enrichment import with_dates
from linernotes.functions.text import normalize_text
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import has_null, union_with_source
from linernotes.schemas.flat import DATE_PARTS


def find_duplicate_urls(artist_url: DataFrame) -> DataFrame:
    """Return each duplicated URL with its row count and its distinct artist and band counts."""
    return (
        artist_url.filter(F.isnotnull("url"))
        .groupBy("url")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("artist_id").alias("n_artists"),
            F.count_distinct("group_id").alias("n_groups"),
        )
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return ``(id, n_rows, n_versions)`` per duplicated id; identical rows are one version."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))
    return (
        versions.groupBy(F.col(key).alias("id"))
        .agg(F.sum("n_copies").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def find_duplicate_places(place: DataFrame) -> DataFrame:
    """Return ``(place_id, place_name, area_id, original_id)`` for places duplicating a lower id.

    Places are duplicates if they have the same name, address and area, ignoring case and
    whitespace. Name and area are required; two missing addresses are treated as equal.
    """
    dedup_keys = ["name_key", "address_key", "area_id"]
    normalized = place.filter(
        F.isnotnull("area_id") & (F.trim("place_name") != "")
    ).withColumns(
        {
            "name_key": normalize_text(F.col("place_name")),
            "address_key": F.coalesce(normalize_text(F.col("address")), F.lit("")),
        }
    )
    duplicate_groups = (
        normalized.groupBy(*dedup_keys)
        .agg(F.min("place_id").alias("original_id"), F.count("*").alias("n_entries"))
        .filter(F.col("n_entries") > 1)
    )
    return (
        lookup_join(normalized, duplicate_groups, dedup_keys)
        .filter(F.col("place_id") != F.col("original_id"))
        .select("place_id", "place_name", "area_id", "original_id")
    )


def _classify_date(prefix: str) -> Column:
    """Classify the quality of the ``begin`` or ``end`` date using the first matching rule."""
    parts = [f"{prefix}_{part}" for part in ("year", "month", "day")]
    date = F.col(f"{prefix}_date")
    return (
        F.when(F.coalesce(*parts).isNull(), "missing")
        .when(has_null(parts), "partial")
        .when(date.isNull(), "impossible")
        .when(date < F.col("begin_date"), "before_begin")
        .when(F.year(date) != F.col(f"{prefix}_year"), "century_restored")
        .otherwise("sound")
    )


def summarize_date_quality(entities: Mapping[str, DataFrame], pivot: int) -> DataFrame:
    """Summarize begin and end date quality as ``(entity, date_column, verdict, n_rows)``."""
    verdicts = [
        _classify_date(prefix).alias(f"{prefix}_date") for prefix in ("begin", "end")
    ]
    date_parts = union_with_source(
        {name: df.select(*DATE_PARTS) for name, df in entities.items()}, "entity"
    )
    return (
        with_dates(date_parts, pivot)
        .select("entity", *verdicts)
        .unpivot("entity", None, "date_column", "verdict")
        .groupBy("entity", "date_column", "verdict")
        .agg(F.count("*").alias("n_rows"))
    )
