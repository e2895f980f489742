"""Deduplicate and upsert records by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Uses an aggregation instead of a ranking window, so each task reduces a hot
    key to one row before the shuffle.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Upsert into a target that is unique by ``keys``; an update replaces a row only if newer.

    Rows without an update skip the aggregation, and also the shuffle if there are few updates.
    """
    updated_keys = updates_df.select(*keys)
    unchanged_df = target_df.join(updated_keys, list(keys), "left_anti")
    candidates_df = target_df.join(updated_keys, list(keys), "left_semi").unionByName(
        updates_df
    )
    return unchanged_df.unionByName(
        latest_per_key(candidates_df, keys, order_by)
    ).select(*target_df.columns)


def find_new_rows(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the rows missing from ``target_df``, using null-safe equality on all columns."""
    join_conditions = [
        F.col(f"new.{name}").eqNullSafe(F.col(f"stored.{name}")) for name in df.columns
    ]
    return df.alias("new").join(target_df.alias("stored"), join_conditions, "left_anti")
