"""Approximate distinct counts and overlaps using mergeable sketches; only sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.sets import tag_rows, union_all

# Base-2 logarithms of the sketch sizes. Both give a standard error of about 0.4%.
HLL_PRECISION = 16
THETA_PRECISION = 16


def _hash_non_null(column: str) -> Column:
    """Hash each non-null value, because sketches would otherwise skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, n_rows, n_null, approx_distinct)`` per column in a single scan."""
    profiles = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(column)).alias("n_null"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(_hash_non_null(column), HLL_PRECISION)
            ).alias("approx_distinct"),
        )
        for column in columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def estimate_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Estimate ``(n_left, n_right, n_union, n_shared)`` for two single-column DataFrames.

    All counts are of distinct non-null values.
    """

    def build_sketch(condition: Column) -> Column:
        return F.theta_sketch_agg(
            F.when(condition, _hash_non_null(left.columns[0])), THETA_PRECISION
        )

    is_left = F.col("_on_left")
    combined_df = union_all(
        [tag_rows(left, _on_left=True), tag_rows(right, _on_left=False)]
    )
    return combined_df.agg(
        build_sketch(is_left).alias("left"), build_sketch(~is_left).alias("right")
    ).select(
        F.theta_sketch_estimate("left").alias("n_left"),
        F.theta_sketch_estimate("right").alias("n_right"),
        F.theta_sketch_estimate(F.theta_union("left", "right", THETA_PRECISION)).alias(
            "n_union"
        ),
        F.theta_sketch_estimate(F.theta_intersection("left", "right")).alias(
            "n_shared"
        ),
    )
