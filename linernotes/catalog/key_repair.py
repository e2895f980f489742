"""Repair the keys of the flat entities: deduplicate by id and null out dangling foreign keys.

Inputs are typed rows. The ``line_id`` and ``last_up`` columns, where present, order the versions of
each id.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.audits import FLAT_FOREIGN_KEYS
from linernotes.operators.integrity import ForeignKey, dangling_values
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.sets import union_with_source, tag_rows
from linernotes.schemas.flat import ENTITIES
from linernotes.storage.scratch import materialize

# The audited foreign keys, plus two that the audit does not cover.
REFERENCES = [
    *FLAT_FOREIGN_KEYS,
    ForeignKey("artist", "end_area_id", "area", "area_id"),
    ForeignKey("release", "script", "script", "code"),
]


def reference_columns(table: str) -> list[str]:
    """Return an entity's foreign key columns, in the column order of its dump."""
    fk_columns = {fk.column for fk in REFERENCES if fk.child == table}
    return [column for column in ENTITIES[table].columns if column in fk_columns]


def get_latest_records(table: str, versions: DataFrame) -> DataFrame:
    """Return the latest record for each id, with the number of discarded rows in ``n_dropped``.

    Ties are broken by the highest foreign key values, then the highest remaining values; nulls sort
    lowest. Partial aggregation reduces each partition to one row per id before the shuffle.
    """
    key = ENTITIES[table].key
    version_columns = [
        column for column in ("line_id", "last_up") if column in versions.columns
    ]
    sort_columns = dict.fromkeys(
        [*version_columns, *reference_columns(table), *versions.drop(key).columns]
    )
    return (
        versions.groupBy(key)
        .agg(
            F.max(F.struct(*sort_columns)).alias("newest"),
            (F.count("*") - 1).alias("n_dropped"),
        )
        .select(key, "newest.*", "n_dropped")
    )


def get_dropped_records(
    table: str, versions: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return each distinct row dropped by deduplication; ``n_copies`` counts its dropped copies."""
    key = ENTITIES[table].key
    columns = versions.columns
    retained = latest.filter(F.col("n_dropped") > 0).select(columns)
    duplicates = versions.join(retained.select(key), key, "left_semi")
    return (
        tag_rows(duplicates, n_copies=1)
        .unionByName(tag_rows(retained, n_copies=-1))
        .groupBy(columns)
        .agg(F.sum("n_copies").alias("n_copies"))
        .filter(F.col("n_copies") > 0)
    )


def dangling_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, id, column_name, value)`` for every dangling foreign key reference.

    The distinct dangling values are aggregated and materialized first. There are usually few, so
    Spark can broadcast them, which avoids a skewed shuffle on hot parent keys.
    """

    def unpivot_references(table: str) -> DataFrame:
        df = tables[table].withColumnRenamed(ENTITIES[table].key, "id")
        return df.unpivot("id", reference_columns(table), "column_name", "value")

    child_tables = filter(reference_columns, ENTITIES)
    references = union_with_source(
        {table: unpivot_references(table) for table in child_tables}, "table_name"
    )
    dangling = materialize(dangling_values(tables, REFERENCES))
    return references.join(dangling, dangling.columns).select(references.columns)


def nullify_dangling_references(
    table: str, latest: DataFrame, dangling: DataFrame
) -> DataFrame:
    """Null out the values found by :func:`dangling_cells` and list their columns in ``cleared``.

    Uses a single join on the table's unique id, regardless of how many foreign keys it has.
    """
    key = ENTITIES[table].key
    fk_columns = reference_columns(table)
    if not fk_columns:
        return latest.withColumn("cleared", F.lit(""))
    dangling_per_id = (
        dangling.filter(F.col("table_name") == table)
        .groupBy(F.col("id").alias(key))
        .agg(F.collect_set("column_name").alias("cleared"))
    )
    is_dangling = {column: F.array_contains("cleared", column) for column in fk_columns}
    updates = {
        column: F.when(is_dangling[column], None).otherwise(F.col(column))
        for column in fk_columns
    }
    cleared = F.concat_ws(
        ",", *(F.when(is_dangling[column], column) for column in fk_columns)
    )
    return latest.join(dangling_per_id, key, "left").withColumns(
        updates | {"cleared": cleared}
    )


def repair_log(repaired: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, id, n_dropped, last_up, cleared)`` for each id changed by a repair."""

    def build_entries(table: str, df: DataFrame) -> DataFrame:
        return flatten_fields(
            df.filter("n_dropped > 0 OR cleared <> ''"),
            id=ENTITIES[table].key,
            n_dropped="n_dropped",
            last_up=(
                "last_up"
                if "last_up" in df.columns
                else F.lit(None).cast("timestamp_ntz")
            ),
            cleared="cleared",
        )

    return union_with_source(
        {table: build_entries(table, df) for table, df in repaired.items()},
        "table_name",
    )
