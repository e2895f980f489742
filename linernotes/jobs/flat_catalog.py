"""Build or partially reload the flat catalogue: stage dumps, then write typed tables and audits."""

from collections.abc import Collection, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linernotes.catalog import audits
from linernotes.concurrency import run_concurrently_by_key
from linernotes.errors import CatalogError
from linernotes.jobs.loading import load_dumps
from linernotes.operators.cleaning import clean
from linernotes.operators.integrity import ForeignKey
from linernotes.operators.sets import union_by_name
from linernotes.schemas.flat import LOOKUP_TABLES, FLAT_TABLES
from linernotes.sources.budget import MAX_BAD_DUMP_RECORDS
from linernotes.sources.dumps import find_dumps
from linernotes.sources.lines import Paths, read_lines
from linernotes.storage.warehouse import Layer, Warehouse


def _write_typed_table(modeled: Layer, name: str, staged_df: DataFrame) -> int:
    """Overwrite a typed table and return its null count, observed on write to avoid another scan.

    For lookup tables only nulls in ``name`` are counted, because the other columns are optional.
    """
    schema = FLAT_TABLES[name].modeled_schema
    checked_columns = ["name"] if name in LOOKUP_TABLES else schema.names
    null_count = F.expr(
        " + ".join(f"count_if(`{column}` IS NULL)" for column in checked_columns)
    )
    observation = Observation()
    typed_df = clean(staged_df, schema).observe(
        observation, null_count.alias("n_null_cells")
    )
    modeled.replace(name, typed_df, schema)
    return observation.get["n_null_cells"]


def _refresh_audits(modeled: Layer, loaded_tables: list[str]) -> None:
    """Rerun the audits that involve the loaded tables, preserving all other audit results."""
    read_table = cache(modeled.table)
    updated_audits = {}

    def get_affected_foreign_keys(
        foreign_keys: Sequence[ForeignKey],
    ) -> list[ForeignKey]:
        return [
            fk
            for fk in foreign_keys
            if fk.child in loaded_tables or fk.parent in loaded_tables
        ]

    def update_audit(audit_name: str, results_df: DataFrame, is_stale: Column) -> None:
        if len(loaded_tables) < len(FLAT_TABLES):
            results_df = results_df.unionByName(
                modeled.table(audit_name).filter(~is_stale)
            )
        updated_audits[audit_name] = results_df

    pk_audit_df = audits.flat_primary_keys(read_table, loaded_tables)
    update_audit(
        "primary_key_audit", pk_audit_df, F.col("table_name").isin(loaded_tables)
    )
    if foreign_keys := get_affected_foreign_keys(audits.FLAT_FOREIGN_KEYS):
        is_affected_fk = F.col("child_table").isin(loaded_tables) | F.col(
            "parent"
        ).isin(loaded_tables)
        update_audit(
            "foreign_key_audit",
            audits.flat_foreign_keys(read_table, foreign_keys),
            is_affected_fk,
        )
    if foreign_keys := get_affected_foreign_keys(audits.CODE_FOREIGN_KEYS):
        is_affected_lookup = F.col("list_name").isin([fk.parent for fk in foreign_keys])
        update_audit(
            "unused_code_audit",
            audits.find_unused_codes(read_table, foreign_keys),
            is_affected_lookup,
        )
    modeled.replace_all(updated_audits)


def _load_flat_tables(
    warehouse: Warehouse, dumps: Mapping[str, Paths], max_bad: int, in_parts: bool
) -> dict[str, int]:
    """Stage, cast and audit dumps in a single draft, and return each typed table's null count."""
    spark = warehouse.spark
    if len(dumps) < len(FLAT_TABLES) and not warehouse.flat_modeled.has_table(
        "primary_key_audit"
    ):
        raise CatalogError(
            f"{warehouse.root} holds no flat catalogue to reload; build it first."
        )
    lines = {name: read_lines(spark, files, in_parts) for name, files in dumps.items()}
    with warehouse.draft() as draft:
        modeled = draft.flat_modeled.listed()
        staged = load_dumps(lines, draft.flat_staging.listed(), max_bad).tables
        null_counts = run_concurrently_by_key(
            spark, staged, lambda name: _write_typed_table(modeled, name, staged[name])
        )
        _refresh_audits(modeled, list(dumps))
    return null_counts


def build_flat_catalog(
    warehouse: Warehouse,
    dump_dir: str,
    max_bad: int = MAX_BAD_DUMP_RECORDS,
    only: Collection[str] | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Load, cast and audit the twenty dumps in ``dump_dir``, overwriting the existing catalogue.

    A table's dump is every file or folder named after it, such as ``area.tsv`` or ``area-2.tsv``.
    The bad-record limit applies per file, or per folder with ``in_parts``. Pass ``only`` to reload
    just those tables of an existing catalogue, as :func:`reload_dump` does.
    Returns ``(table_name, n_rows, n_ids, is_key, n_null_cells)`` for each loaded table.
    """
    names = list(only or FLAT_TABLES)
    dumps = find_dumps(warehouse.spark, dump_dir)
    if missing := [name for name in names if name not in dumps]:
        raise CatalogError(f"{dump_dir} holds no dump of {', '.join(missing)}.")
    null_counts = _load_flat_tables(
        warehouse, {name: dumps[name] for name in names}, max_bad, in_parts
    )
    null_count_map = F.map_from_arrays(
        F.lit(list(null_counts)), F.lit(list(null_counts.values()))
    )
    pk_audit_df = warehouse.flat_modeled.table("primary_key_audit")
    return pk_audit_df.filter(F.col("table_name").isin(names)).select(
        "table_name",
        "n_rows",
        F.col("n_distinct").alias("n_ids"),
        "is_key",
        null_count_map[F.col("table_name")].cast("long").alias("n_null_cells"),
    )


def reload_dump(
    warehouse: Warehouse,
    table: str,
    files: Paths,
    max_bad: int = MAX_BAD_DUMP_RECORDS,
    in_parts: bool = False,
) -> DataFrame:
    """Overwrite one table of an existing catalogue from dump files, regardless of their names.

    The rules of a full build apply. No other dump is read, other tables keep their load reports and
    malformed lines, and only the audits that involve this table are rerun. All tables are committed
    together, so a failed reload changes nothing. Returns :func:`get_catalog_status`.
    """
    if table not in FLAT_TABLES:
        raise CatalogError(f"The flat catalogue has no table {table}.")
    _load_flat_tables(warehouse, {table: files}, max_bad, in_parts)
    return get_catalog_status(warehouse)


def get_catalog_status(warehouse: Warehouse) -> DataFrame:
    """Return metrics for every flat table, using only the stored load reports and audits.

    Counts rows, distinct ids, malformed lines, rejected files and orphaned foreign keys. Unused
    codes are counted only for lookup tables that another table references.
    """
    read_table = warehouse.flat_modeled.table
    pk_audit_df = read_table("primary_key_audit")
    fk_audit_df = read_table("foreign_key_audit")
    unused_codes_df = (
        read_table("unused_code_audit").select("list_name", "code").distinct()
    )
    load_report_df = warehouse.flat_staging.table("load_report").withColumnRenamed(
        "feed", "table_name"
    )
    metrics_df = union_by_name(
        [
            pk_audit_df.selectExpr("table_name", "n_rows", "n_distinct AS n_ids"),
            load_report_df.selectExpr(
                "table_name", "n_malformed", "int(NOT accepted) AS n_refused"
            ),
            fk_audit_df.selectExpr("child_table AS table_name", "n_orphans"),
            unused_codes_df.selectExpr("list_name AS table_name", "1 AS n_unused"),
        ]
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics_df.columns[1:]
    )
    is_referenced_lookup = F.col("table_name").isin(
        [fk.parent for fk in audits.CODE_FOREIGN_KEYS]
    )
    status_df = metrics_df.groupBy("table_name").agg(*totals)
    return status_df.withColumn(
        "n_unused", F.when(is_referenced_lookup, F.col("n_unused"))
    )
