"""Set operations for combining and comparing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def has_null(columns: Iterable[str]) -> Column:
    """Return whether any of the columns is null, in which case the row cannot equal another."""
    return reduce(or_, map(F.isnull, columns))


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals and a DDL schema without starting a Python worker."""
    structs = [F.struct(*map(F.lit, row)) for row in rows]
    return spark.tvf.inline(F.array(*structs).cast(f"array<struct<{schema}>>"))


def tag_rows(rows: DataFrame, **literals: object) -> DataFrame:
    """Prepend literal columns to the existing columns."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, using the column names of the first."""
    return reduce(DataFrame.union, dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply :func:`union_all`, prepending ``source_column`` with the name of each row's source."""
    return union_all(
        tag_rows(rows, **{source_column: name}) for name, rows in dfs.items()
    )


def classify_overlap(
    left: DataFrame, right: DataFrame, labels: tuple[str, str, str], label_column: str
) -> DataFrame:
    """Label each distinct row as ``(left only, right only, shared)`` in a single aggregation.

    A row containing a null never matches, so it is returned once for each side it appears in.
    """
    left_only, right_only, shared = labels
    is_left = F.col("_on_left")
    label = F.when(F.bool_and(is_left), left_only).when(F.bool_or(is_left), shared)
    return (
        union_all([tag_rows(left, _on_left=True), tag_rows(right, _on_left=False)])
        .groupBy(*left.columns, (has_null(left.columns) & is_left).alias("_apart"))
        .agg(label.otherwise(right_only).alias(label_column))
        .drop("_apart")
    )


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct rows found in only one snapshot, with ``change``: ``added`` or ``removed``.

    The comparison is null-safe. Both directions are computed in a single aggregation.
    """
    is_new = F.col("_is_new")
    return (
        union_all([tag_rows(before, _is_new=False), tag_rows(after, _is_new=True)])
        .groupBy(*before.columns)
        .agg(
            F.when(F.every(is_new), "added")
            .when(F.every(~is_new), "removed")
            .alias("change")
        )
        .dropna(subset="change")
    )
