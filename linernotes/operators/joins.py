"""Skew-resistant joins for data where one key holds a large share of the rows.

A plain join of two scans does not need these operators, because adaptive query execution (AQE)
splits its skewed partitions. They cover the query shapes that AQE cannot handle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.cells import safe_integer
from linernotes.operators.sets import has_null
from linernotes.session import shuffle_partitions

# Target number of rows from each side in one tile (a pair of salt buckets) of a hot key.
TILE_ROWS = 128

# Only the hottest keys are salted, which bounds the broadcast key list (16 bytes per key). Any
# other key is joined unsalted and accounts for less than 1 / MAX_TILED_KEYS of all pairs.
MAX_TILED_KEYS = 50_000


class Tiling(NamedTuple):
    """Salting config: up to ``max_strips`` buckets of about ``rows`` rows per side of a hot key.

    Hashing distributes a small number of large rows unevenly. If a column numbers a side's rows
    within each key, they are assigned to buckets round-robin instead.
    """

    rows: int
    max_strips: int
    left_number: str | None = None
    right_number: str | None = None


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate that has one row per key.

    Spark would reuse the aggregate's partitioning, but it only splits a skewed partition if both
    sides come directly from a shuffle. Adding a key hash to the join keys forces a separate shuffle
    of the small side. It also lets the sort compare numbers instead of URLs and names.
    """
    key_hash = F.xxhash64(*keys)
    return (
        rows.withColumn("_digest", key_hash)
        .join(lookup.withColumn("_digest", key_hash), ["_digest", *keys], how)
        .drop("_digest")
    )


def _tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tiling: Tiling
) -> DataFrame:
    """Return the number of salt buckets on each side for every hot key."""

    def hash_keys(df: DataFrame, is_left: bool) -> DataFrame:
        non_null_df = df.filter(~has_null(keys))
        return non_null_df.select(
            F.xxhash64(*keys).alias("_digest"), F.lit(is_left).alias("on_left")
        )

    def count_rows(condition: Column) -> Column:
        # Unmatched rows still have to be shuffled, so count an empty side as one row.
        return F.greatest(F.count_if(condition).cast("double"), F.lit(1.0))

    def count_buckets(count_column: str) -> Column:
        return F.least(
            F.ceil(F.col(count_column) / tiling.rows), F.lit(tiling.max_strips)
        ).cast("int")

    return (
        hash_keys(left, True)
        .union(hash_keys(right, False))
        .groupBy("_digest")
        .agg(
            count_rows(F.col("on_left")).alias("n_left"),
            count_rows(~F.col("on_left")).alias("n_right"),
        )
        .filter(F.greatest("n_left", "n_right") > tiling.rows)
        .orderBy(F.desc(F.col("n_left") * F.col("n_right")), "_digest")
        .limit(MAX_TILED_KEYS)
        .select(
            "_digest",
            count_buckets("n_left").alias("_rows"),
            count_buckets("n_right").alias("_columns"),
        )
    )


def fanout_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tiling: Tiling | None = None,
) -> DataFrame:
    """Run a many-to-many ``inner`` or ``left`` equi-join, salted to balance output across tasks.

    A key with 100,000 rows on each side is a small input but yields ten billion pairs, which skew
    detection by input size misses. Keys are therefore counted first, and each hot key is salted
    into a grid: a left row is replicated to all tiles of one grid row, and a right row to all tiles
    of one grid column, so each pair matches in exactly one tile. Salts are row hashes, which makes
    task retries deterministic. The default ``tiling`` suits small rows whose pairs are cheap.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A fan-out join is 'inner' or 'left', not {how!r}.")
    n_partitions = shuffle_partitions(left.sparkSession)
    tiling = tiling or Tiling(TILE_ROWS, n_partitions)
    grids = F.broadcast(_tile_grids(left, right, keys, tiling))
    salted_keys = [*keys, "_row", "_column"]

    def add_salt(
        df: DataFrame, index_column: str | None, salt_column: str, replica_column: str
    ) -> DataFrame:
        # Rows with a null join key never match, so they can go to any tile.
        n_buckets = F.when(has_null(keys), 2**30).otherwise(
            F.coalesce(f"{salt_column}s", F.lit(1))
        )
        replica_ids = F.sequence(
            F.lit(0), F.coalesce(f"{replica_column}s", F.lit(1)) - 1
        )
        return (
            df.withColumn("_digest", F.xxhash64(*keys))
            .join(grids, "_digest", "left")
            .select(
                *df.columns,
                F.pmod(index_column or F.xxhash64(*df.columns), n_buckets)
                .cast("int")
                .alias(salt_column),
                F.explode(replica_ids).alias(replica_column),
            )
            # An explicit partition count stops AQE from coalescing tiles with small inputs.
            .repartition(n_partitions, *salted_keys)
        )

    right = right.dropna(subset=list(keys))
    salted_left = add_salt(left, tiling.left_number, "_row", "_column")
    salted_right = add_salt(right, tiling.right_number, "_column", "_row")
    return salted_left.join(salted_right, salted_keys, how).drop("_row", "_column")


def any_key_join(
    left: DataFrame, right: DataFrame, key: str, right_keys: Sequence[str]
) -> DataFrame:
    """Join rows where the left ``key`` equals any of ``right_keys``, returning each pair once.

    Uses a single equi-join, because an ``OR`` condition would require a nested loop join.
    """
    exploded_key = F.explode(F.array_distinct(F.array(*right_keys)))
    return fanout_join(left, right.withColumn(key, exploded_key), [key])


def cast_key_join(
    left: DataFrame, right: DataFrame, string_key: str, key: str, how: str = "inner"
) -> DataFrame:
    """Join a raw string column to an integer key; values that fail the cast never match."""
    return left.join(right, safe_integer(left[string_key]) == right[key], how)


def not_in(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Apply SQL's ``key NOT IN (excluded)`` without the unbounded broadcast Spark plans for it.

    The result is empty if any excluded key is null. A row with a null key is kept only if
    ``excluded`` is empty.
    """
    excluded_keys = excluded.select(key).distinct()
    # Null if there are no excluded keys, otherwise whether all of them are non-null.
    all_non_null = excluded_keys.agg(F.bool_and(F.isnotnull(key))).scalar()
    passes_null_check = all_non_null.isNull() | (all_non_null & F.isnotnull(key))
    return lookup_join(
        rows.filter(passes_null_check), excluded_keys, [key], "left_anti"
    ).select(*rows.columns)
