"""Flatten nested documents without a shuffle. All operators support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_rows_with_value(rows: DataFrame, path: str, value: str) -> DataFrame:
    """Drop rows where the field at ``path`` equals ``value``; keep rows where it is null."""
    return rows.filter(~F.col(path).eqNullSafe(value))


def flatten_fields(rows: DataFrame, /, **paths: Column | str) -> DataFrame:
    """Select nested fields as named top-level columns; a null struct yields null."""
    columns = {
        name: F.col(path) if isinstance(path, str) else path
        for name, path in paths.items()
    }
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def unnest(rows: DataFrame, path: str, name: str) -> DataFrame:
    """Explode an array into one row per element, as ``name`` with its position in ``<name>_no``.

    Null and duplicate elements are kept; a null or empty array produces no rows.
    """
    return rows.select("*", F.posexplode(path).alias(f"{name}_no", name))


def unnest_product(rows: DataFrame, /, **paths: str) -> DataFrame:
    """Explode several arrays of the same document into their Cartesian product."""
    for name, path in paths.items():
        rows = unnest(rows, path, name)
    return rows
