"""Ranking and row numbering without sorting a whole table in a single partition."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.storage.scratch import materialize


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows, breaking ties on all columns for a deterministic result.

    Each task keeps only its local top ``k`` rows; nothing else is shuffled.
    """
    return df.orderBy(*order_by, *df.columns).limit(k)


def add_row_numbers_by_run(
    df: DataFrame, run_id: Column, output_column: str
) -> DataFrame:
    """Add 1-based row numbers across ordered runs of rows, without a shuffle.

    Each ``run_id`` value must identify a contiguous range of one partition, such as a file split.
    The rows are materialized to keep their positions stable, and each run is offset by the total
    size of the preceding runs. The offsets, one row per run, are also materialized so that Spark
    can use their size to decide whether to broadcast them.
    """
    indexed_df = materialize(
        df.withColumns({"_run": run_id, "_place": F.monotonically_increasing_id()})
    )
    run_sizes = indexed_df.groupBy("_run").agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    n_preceding = F.sum("size").over(Window.orderBy("_run")) - F.col("size")
    offsets = materialize(
        run_sizes.select("_run", (1 + n_preceding - F.col("first")).alias("_shift"))
    )
    row_number = (F.col("_place") + F.col("_shift")).alias(output_column)
    return indexed_df.join(offsets, "_run").select(*df.columns, row_number)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers in the given order.

    Tied rows are sorted by a single task, so end ``order_by`` with a tiebreaker column.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return add_row_numbers_by_run(sorted_df, F.spark_partition_id(), output_column)


def build_range_filter(df: DataFrame, column: str, max_ranges: int = 16) -> Column:
    """Build a range predicate covering all values of an integer column, for Parquet pushdown.

    Values are grouped into equal-width buckets, and each non-empty bucket gives a min/max range.
    """
    value = F.col(column)
    min_value, max_value = (
        df.agg(agg_func(column)).scalar() for agg_func in (F.min, F.max)
    )
    buckets = df.groupBy(
        F.width_bucket(value, min_value, max_value, max_ranges - 1).alias("part")
    )
    ranges = buckets.agg(F.min(value), F.max(value)).collect()
    return reduce(
        or_, (value.between(low, high) for _, low, high in ranges), F.lit(False)
    )
