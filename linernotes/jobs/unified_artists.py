"""Write the artist table that combines both catalogues."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import trusted
from linernotes.catalog.unified_artists import (
    build_flat_profiles,
    build_nested_profiles,
    unify_artist_profiles,
)
from linernotes.errors import KeyViolationError
from linernotes.operators.sets import union_with_source, tag_rows
from linernotes.storage.scratch import materialize_all
from linernotes.storage.warehouse import Warehouse


def _ids(
    flat_ids_df: DataFrame, nested_ids_df: DataFrame, is_written: bool
) -> DataFrame:
    ids_df = (
        union_with_source({"flat": flat_ids_df, "nested": nested_ids_df}, "side")
        .toDF("side", "id")
        .dropna()
    )
    return tag_rows(ids_df, is_written=is_written)


def _validate_artist_coverage(
    unified_df: DataFrame, artist: DataFrame, documents: DataFrame
) -> None:
    expected_ids_df = _ids(
        artist.select("artist_id"), trusted(documents).select("id.val"), False
    )
    written_ids_df = _ids(
        unified_df.select("flat_id"), unified_df.select("nested_id"), True
    )
    violation = (
        expected_ids_df.union(written_ids_df)
        .groupBy("side", "id")
        .agg(
            F.count_if("is_written").alias("n_rows"),
            F.every("is_written").alias("is_unknown"),
        )
        .filter("n_rows <> 1 OR is_unknown")
        .first()
    )
    if violation:
        reason = (
            "is in neither catalogue"
            if violation.is_unknown
            else f"has {violation.n_rows} rows"
        )
        raise KeyViolationError(
            f"In the unified table, {violation.side} artist {violation.id} {reason}."
        )


def build_unified_artists(
    warehouse: Warehouse,
    artist: DataFrame,
    area: DataFrame,
    recording: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Rebuild ``unified_artist`` from three typed flat tables and the nested artist documents.

    The table is committed only if it contains every artist from either catalogue exactly once, so
    duplicate ids in the flat artist or area tables must be repaired first.
    """
    profiles = materialize_all(
        build_flat_profiles(artist, area, recording), build_nested_profiles(documents)
    )
    with warehouse.draft() as draft:
        unified_df = draft.reporting.replace(
            "unified_artist", unify_artist_profiles(*profiles)
        )
        _validate_artist_coverage(unified_df, artist, documents)
    return unified_df
