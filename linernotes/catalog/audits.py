"""Primary key and foreign key audits for both catalogues."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.integrity import (
    ForeignKey,
    audit_foreign_keys,
    audit_keys,
    unused_parent_values,
)
from linernotes.operators.nesting import flatten_fields
from linernotes.operators.sets import union_with_source
from linernotes.schemas.flat import LOOKUP_TABLES, FLAT_TABLES, RELATIONSHIPS
from linernotes.storage.scratch import materialize_all

# Loads a table by name, from staged data or from a warehouse layer.
TableLoader = Callable[[str], DataFrame]

FLAT_FOREIGN_KEYS = [
    ForeignKey(*rel, FLAT_TABLES[rel.parent].key) for rel in RELATIONSHIPS
]
CODE_FOREIGN_KEYS = [fk for fk in FLAT_FOREIGN_KEYS if fk.parent in LOOKUP_TABLES]

NESTED_FOREIGN_KEYS = [
    ForeignKey("label", "par_id", "label", "label_id"),
    ForeignKey("sublabel", "origin_label_id", "label", "label_id"),
    ForeignKey("sublabel", "sub_id", "label", "label_id"),
    ForeignKey("label_url", "label_id", "label", "label_id"),
    ForeignKey("artist_url", "artist_id", "artist", "id"),
    ForeignKey("artist", "band_id", "band", "id"),
]

# Candidate natural keys of the modeled nested tables, formatted as table.column+column.
NESTED_KEY_CANDIDATES = [
    "label.label_id",
    "sublabel.sub_id",
    "band.id",
    "artist_url.url",
    "artist.id+band_id",
]

# Primary and foreign keys of a built nested catalogue, including surrogate and repaired keys.
BUILD_PRIMARY_KEYS = [
    *(
        f"{table}.uuid"
        for table in ("artist", "artist_url", "aliases", "variations", "label_url")
    ),
    "band.id",
    "label.label_id",
    "label_final.label_id",
]
BUILD_FOREIGN_KEYS = [
    ForeignKey("artist_url", "artist_id", "artist", "id"),
    ForeignKey("artist", "band_id", "band", "id"),
    ForeignKey("label", "par_id", "label", "label_id"),
    ForeignKey("label_final", "par_id", "label_final", "label_id"),
    ForeignKey("label_url", "label_id", "label_final", "label_id"),
]


def _load_tables(
    load_table: TableLoader, foreign_keys: Iterable[ForeignKey]
) -> dict[str, DataFrame]:
    names = {name for fk in foreign_keys for name in (fk.child, fk.parent)}
    return {name: load_table(name) for name in sorted(names)}


def flat_primary_keys(load_table: TableLoader, names: Iterable[str]) -> DataFrame:
    """Check whether the first column of each named flat table is a valid primary key."""
    return audit_keys(
        {name: load_table(name).select(FLAT_TABLES[name].key) for name in names}
    )


def flat_foreign_keys(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey] = FLAT_FOREIGN_KEYS
) -> DataFrame:
    """Count null and orphaned foreign key values in the typed flat tables."""
    return _check_foreign_keys(load_table, foreign_keys)


def find_unused_codes(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey] = CODE_FOREIGN_KEYS
) -> DataFrame:
    """Return ``(list_name, code, name)`` for lookup codes that no flat catalogue row references."""
    tables = _load_tables(load_table, foreign_keys)
    codes = union_with_source(
        {fk.parent: tables[fk.parent]["code", "name"] for fk in foreign_keys},
        "list_name",
    )
    unused = unused_parent_values(tables, foreign_keys).toDF("list_name", "code")
    return unused.join(codes, ["list_name", "code"])


def _check_primary_keys(
    load_table: TableLoader, candidates: Iterable[str]
) -> DataFrame:
    def select_key(candidate: str) -> DataFrame:
        table, columns = candidate.split(".")
        return load_table(table).select(columns.split("+"))

    return audit_keys(
        {candidate: select_key(candidate) for candidate in candidates}, "candidate"
    )


def _check_foreign_keys(
    load_table: TableLoader, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    return audit_foreign_keys(
        _load_tables(load_table, foreign_keys), list(dict.fromkeys(foreign_keys))
    )


def _format_foreign_key_checks(fk_checks: DataFrame) -> DataFrame:
    relation = F.concat_ws(".", "child_table", "child_column").alias("relation")
    return fk_checks.select(relation, "n_rows", "n_null_fk", "n_orphans")


def nested_primary_keys(load_table: TableLoader) -> DataFrame:
    """Check which candidate natural keys of the modeled nested tables are valid."""
    return _check_primary_keys(load_table, NESTED_KEY_CANDIDATES).drop("n_repeated_ids")


def nested_foreign_keys(load_table: TableLoader) -> DataFrame:
    """Count null and orphaned foreign key values in the modeled nested tables."""
    return _format_foreign_key_checks(
        _check_foreign_keys(load_table, NESTED_FOREIGN_KEYS)
    )


def _summarize_key_checks(pk_checks: DataFrame, fk_checks: DataFrame) -> DataFrame:
    pk_summary = flatten_fields(
        pk_checks,
        table_name=F.substring_index("candidate", ".", 1),
        column_name=F.substring_index("candidate", ".", -1),
        kind=F.lit("primary"),
        parent=F.lit(None).cast("string"),
        n_rows="n_rows",
        n_null="n_null",
        n_violations=F.col("n_rows") - F.col("n_distinct"),
    )
    fk_summary = flatten_fields(
        fk_checks,
        table_name="child_table",
        column_name="child_column",
        kind=F.lit("foreign"),
        parent="parent",
        n_rows="n_rows",
        n_null="n_null_fk",
        n_violations="n_orphans",
    )
    return pk_summary.unionByName(fk_summary).withColumn(
        "passed", F.col("n_violations") == 0
    )


def run_nested_build_audits(load_table: TableLoader) -> dict[str, DataFrame]:
    """Return all audits of a built nested catalogue, keyed by name. Shared checks run only once.

    ``key_audit`` has one row for each ``primary`` and ``foreign`` key. For a primary key,
    ``n_violations`` is the row count (including null keys) minus the distinct count. For a foreign
    key, it is the number of rows whose non-null value has no match in ``parent``.
    """
    pk_checks, fk_checks = materialize_all(
        _check_primary_keys(load_table, [*BUILD_PRIMARY_KEYS, *NESTED_KEY_CANDIDATES]),
        _check_foreign_keys(load_table, [*BUILD_FOREIGN_KEYS, *NESTED_FOREIGN_KEYS]),
    )

    def get_pk_checks(candidates: list[str]) -> DataFrame:
        return pk_checks.filter(F.col("candidate").isin(candidates))

    def get_fk_checks(foreign_keys: list[ForeignKey]) -> DataFrame:
        fk_names = [f"{fk.child}.{fk.column}.{fk.parent}" for fk in foreign_keys]
        fk_name = F.concat_ws(".", "child_table", "child_column", "parent")
        return fk_checks.filter(fk_name.isin(fk_names))

    return {
        "key_audit": _summarize_key_checks(
            get_pk_checks(BUILD_PRIMARY_KEYS), get_fk_checks(BUILD_FOREIGN_KEYS)
        ),
        "primary_key_audit": get_pk_checks(NESTED_KEY_CANDIDATES).drop(
            "n_repeated_ids"
        ),
        "foreign_key_audit": _format_foreign_key_checks(
            get_fk_checks(NESTED_FOREIGN_KEYS)
        ),
        "label_final_key_audit": get_pk_checks(["label_final.label_id"]).drop(
            "candidate"
        ),
        "label_final_link_audit": fk_checks.filter(F.col("parent") == "label_final"),
    }
