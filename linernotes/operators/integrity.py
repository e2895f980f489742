"""Exact audits of primary and foreign keys.

The audits aggregate instead of joining: map-side aggregation leaves one count per value, so a hot
key costs one shuffled row per task. Each table is scanned once, regardless of the number of checks.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linernotes.functions.bits import bitmap_bit_mask, bitmap_word_index
from linernotes.operators.sets import (
    has_null,
    literal_rows,
    union_with_source,
    union_all,
    union_by_name,
)


class ForeignKey(NamedTuple):
    """An integer column of ``child`` that references a column of ``parent``."""

    child: str
    column: str
    parent: str
    parent_column: str


def audit_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, n_rows)`` for every table, including empty ones."""
    counts = {name: df.agg(F.count("*").alias("n_rows")) for name, df in tables.items()}
    return union_with_source(counts, "table_name")


def _sum_or_zero(count: Column) -> Column:
    return F.coalesce(F.sum(count), F.lit(0))


def _aggregate_per_check(
    df: DataFrame, index_col: str, n_checks: int, *measures: Column
) -> DataFrame:
    """Aggregate by the check index in ``index_col``, including checks that have no rows."""
    all_checks = literal_rows(
        df.sparkSession, ([i] for i in range(n_checks)), f"{index_col} int"
    )
    padded = df.unionByName(all_checks, allowMissingColumns=True)
    return padded.groupBy(index_col).agg(*measures).drop(index_col)


def count_ids(df: DataFrame, key: str) -> DataFrame:
    """Return one row, ``(n_rows, n_ids)``: the row count and exact distinct non-null ``key`` count.

    Integer ids are mostly dense, so they are packed into bitmaps, up to 64 ids per shuffled row.
    """
    if df.schema[key].dataType != LongType():
        return df.agg(
            F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_ids")
        )
    bitmap_counts = df.groupBy(bitmap_word_index(key)).agg(
        F.count("*").alias("n_rows"),
        F.bit_count(F.bit_or(bitmap_bit_mask(key))).alias("n_ids"),
    )
    return bitmap_counts.agg(
        *(_sum_or_zero(F.col(name)).alias(name) for name in ("n_rows", "n_ids"))
    )


def _key_values(candidate: DataFrame, index: int) -> DataFrame:
    """Alias key columns by position and type so that different candidate keys can be unioned."""
    key_cols = [
        F.col(field.name).alias(f"key_{position}_{field.dataType.typeName()}")
        for position, field in enumerate(candidate.schema)
    ]
    has_null_key = has_null(candidate.columns).alias("has_null")
    return candidate.select(F.lit(index).alias("candidate_no"), has_null_key, *key_cols)


def _key_measures(is_composite: Column) -> list[Column]:
    """Build the key audit aggregates, which expect one row per key value with its ``count``."""
    count = F.col("count")
    is_key_value = ~F.col("has_null") | (F.col("has_null") & is_composite)
    n_rows = _sum_or_zero(count)
    n_distinct = F.count_if(is_key_value)
    return [
        n_rows.alias("n_rows"),
        n_distinct.alias("n_distinct"),
        _sum_or_zero(F.when(F.col("has_null"), count)).alias("n_null"),
        F.count_if(is_key_value & (count > 1)).alias("n_repeated_ids"),
        (n_rows == n_distinct).alias("is_key"),
    ]


def audit_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Audit a key, returning one row: ``(n_rows, n_distinct, n_null, n_repeated_ids, is_key)``.

    A null single-column key does not count as a value, but a composite key containing nulls does.
    """
    counts = df.groupBy(*key_cols).count().withColumn("has_null", has_null(key_cols))
    return counts.agg(*_key_measures(F.lit(len(key_cols) > 1)))


def audit_keys(
    candidates: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Batch version of :func:`audit_key`; each DataFrame must hold only its key columns."""
    values = union_by_name(
        _key_values(df, i) for i, df in enumerate(candidates.values())
    )
    index = F.col("candidate_no")
    name = F.lit(list(candidates))[index].alias(label_col)
    is_composite = F.lit([len(df.columns) > 1 for df in candidates.values()])[index]
    counts = values.groupBy(*values.columns).count()
    return _aggregate_per_check(
        counts, "candidate_no", len(candidates), name, *_key_measures(is_composite)
    )


def _value_usage(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count child rows per foreign key and value, and flag whether the parent has the value."""
    refs: dict[str, list[Column]] = defaultdict(list)
    for fk_index, fk in enumerate(foreign_keys):
        sides = [(fk.child, fk.column, False), (fk.parent, fk.parent_column, True)]
        for table, column, is_parent in sides:
            refs[table].append(
                F.struct(
                    F.lit(fk_index).alias("link_no"),
                    F.col(column).alias("value"),
                    F.lit(is_parent).alias("is_parent"),
                )
            )
    values = union_all(
        tables[name].select(F.inline(F.array(*refs[name]))) for name in refs
    )
    return values.groupBy("link_no", "value").agg(
        F.count_if(~F.col("is_parent")).alias("n_children"),
        F.bool_or("is_parent").alias("in_parent"),
    )


def _foreign_key_attribute(
    foreign_keys: Sequence[ForeignKey], attribute: str
) -> Column:
    return F.lit([getattr(fk, attribute) for fk in foreign_keys])[F.col("link_no")]


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the total, null-key and orphaned child rows for each foreign key."""
    n_children = F.col("n_children")
    is_null = F.isnull("value")
    return _aggregate_per_check(
        _value_usage(tables, foreign_keys),
        "link_no",
        len(foreign_keys),
        _foreign_key_attribute(foreign_keys, "child").alias("child_table"),
        _foreign_key_attribute(foreign_keys, "column").alias("child_column"),
        _foreign_key_attribute(foreign_keys, "parent").alias("parent"),
        _sum_or_zero(n_children).alias("n_rows"),
        _sum_or_zero(F.when(is_null, n_children)).alias("n_null_fk"),
        _sum_or_zero(F.when(~is_null & ~F.col("in_parent"), n_children)).alias(
            "n_orphans"
        ),
    )


def unused_parent_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``(parent, value)`` for each foreign key's unreferenced parent values."""
    unused = _value_usage(tables, foreign_keys).filter(
        (F.col("n_children") == 0) & F.isnotnull("value")
    )
    return unused.select(
        _foreign_key_attribute(foreign_keys, "parent").alias("parent"), "value"
    )


def dangling_values(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return ``(table_name, column_name, value)`` for each distinct value with no parent row."""
    dangling = _value_usage(tables, foreign_keys).filter(
        ~F.col("in_parent") & F.isnotnull("value")
    )
    table = _foreign_key_attribute(foreign_keys, "child")
    column = _foreign_key_attribute(foreign_keys, "column")
    return dangling.select(
        table.alias("table_name"), column.alias("column_name"), "value"
    )
