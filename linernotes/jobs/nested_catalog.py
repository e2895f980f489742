"""Build the nested catalogue: stage JSON documents, write modeled tables and repair labels."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.audits import run_nested_build_audits
from linernotes.catalog.modeling import MODELED_TABLES, label_table, sublabel_table
from linernotes.catalog.revisions import upsert_documents
from linernotes.concurrency import run_concurrently
from linernotes.errors import KeyViolationError
from linernotes.jobs import label_delivery
from linernotes.jobs.label_repair import repair_labels
from linernotes.jobs.loading import (
    load_document_files,
    ingest_delivery,
    write_clean_documents,
)
from linernotes.jobs.storing import store_checked
from linernotes.operators.integrity import audit_key, audit_keys
from linernotes.sources.budget import MAX_BAD_JSON_RECORDS
from linernotes.sources.deliveries import Delivery
from linernotes.sources.lines import Paths
from linernotes.storage.warehouse import Layer, Warehouse

# Tables built by unnesting arrays, mapped to the column that holds the source document's id.
# Sublabels are omitted because each label's parent already records that relationship.
_UNNESTED_TABLES = {
    "artist": "id",
    "band": "id",
    "artist_url": "artist_id",
    "aliases": "artist_id",
    "variations": "artist_id",
    "label_url": "label_id",
}


def _duplicate_key_error(*tables: str) -> KeyViolationError:
    return KeyViolationError(
        f"Keys of {', '.join(sorted(tables))} repeat, so doc_no repeats too."
    )


def model_table(modeled: Layer, name: str, documents: DataFrame) -> DataFrame:
    """Overwrite one modeled table and check its key, raising on duplicate surrogate keys."""
    table = MODELED_TABLES[name]
    df = table.build(documents)
    if table.key != "uuid":
        return store_checked(modeled, name, df, table.key).rows
    if not audit_key(df, "uuid").first().is_key:
        raise _duplicate_key_error(name)
    return modeled.replace(name, df)


def _write_and_repair_labels(modeled: Layer, labels: DataFrame) -> None:
    repair_labels(modeled, modeled.replace("label", label_table(labels)))


def _audit_tables(
    modeled: Layer, tables: dict[str, DataFrame], labels: DataFrame
) -> None:
    """Write audit results for the modeled tables, raising only on duplicate surrogate keys."""
    read_table = (tables | {"sublabel": sublabel_table(labels)}).get
    key_audit_df = modeled.replace_all(run_nested_build_audits(read_table))["key_audit"]
    if violations := key_audit_df.filter(
        "column_name = 'uuid' AND NOT passed"
    ).collect():
        raise _duplicate_key_error(*(row.table_name for row in violations))


def _rebuild_derived_tables(
    draft: Warehouse, staged: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Rebuild the tables derived from the given document kinds; audit and return all tables."""
    modeled = draft.nested_modeled.listed()
    documents = write_clean_documents(staged, draft.nested_staging)
    models = {name: MODELED_TABLES[name] for name in _UNNESTED_TABLES}
    rebuilt_tables = {
        name: m.build(documents[m.kind])
        for name, m in models.items()
        if m.kind in staged
    }
    actions = [partial(modeled.replace_all, rebuilt_tables)]
    if "label" in staged:
        actions.append(partial(_write_and_repair_labels, modeled, documents["label"]))
    run_concurrently(draft.spark, *actions)
    tables = {name: modeled.table(name) for name in (*models, "label", "label_final")}
    _audit_tables(modeled, tables, draft.nested_staging.table("label_clean"))
    return tables


def _run_full_rebuild(
    draft: Warehouse, staged: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    if draft.nested_modeled.has_table("label_current"):
        label_delivery.overwrite_current_labels(draft, staged["label"])
    return _rebuild_derived_tables(draft, staged)


def build_nested_catalog(
    warehouse: Warehouse,
    artist_files: Paths,
    label_files: Paths,
    max_bad: int = MAX_BAD_JSON_RECORDS,
    in_parts: bool = False,
) -> DataFrame:
    """Load, filter, model, repair and audit the documents, overwriting the existing catalogue.

    JSON is staged as Parquet first to allow nested column pruning. The bad-record limit applies per
    file, or per folder with ``in_parts``. Tables are committed only after all have been written and
    their audits recorded in ``key_audit``. A duplicate ``uuid`` fails the build; other violations
    are only reported. Returns ``(table_name, n_rows, n_ids)``.
    """
    files = {"artist": artist_files, "label": label_files}
    with warehouse.draft() as draft:
        load_result = load_document_files(
            files, draft.nested_staging.listed(), max_bad, in_parts
        )
        tables = _run_full_rebuild(draft, load_result.tables)
    ids_by_table = {
        name: tables[name].select(_UNNESTED_TABLES.get(name, "label_id"))
        for name in tables
    }
    return audit_keys(ids_by_table).select(
        "table_name", "n_rows", F.col("n_distinct").alias("n_ids")
    )


def build_from_documents(
    warehouse: Warehouse, documents: Mapping[str, DataFrame]
) -> None:
    """Build as in :func:`build_nested_catalog`, from parsed ``artist`` and ``label`` documents."""
    with warehouse.draft() as draft:
        _run_full_rebuild(draft, draft.nested_staging.replace_all(documents))


def apply_delivery(warehouse: Warehouse, delivery: Delivery) -> None:
    """Apply a delivery's artist and label upserts and deletes to an existing catalogue.

    The latest document for an id replaces all staged versions, and deletes the id if it fails the
    data quality filter. The tables for each delivered kind are rebuilt, label parents are repaired
    again, and all changes are committed together. The operation is idempotent.
    """
    if not delivery:
        return
    with warehouse.draft() as draft:
        staging = draft.nested_staging
        latest = ingest_delivery(delivery, staging)
        merged = {
            kind: upsert_documents(staging.table(kind), latest[kind]) for kind in latest
        }
        _rebuild_derived_tables(draft, staging.replace_all(merged))
        if "label" in latest and draft.nested_modeled.has_table("label_current"):
            label_delivery.update_current_labels(draft, latest["label"])


def merge_into_catalog(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Run :func:`apply_delivery` on label JSON lines; return ``label_current`` with ``origin``."""
    if not warehouse.nested_modeled.has_table("label_current"):
        label_delivery.overwrite_current_labels(
            warehouse, warehouse.nested_staging.table("label")
        )
    apply_delivery(warehouse, {"label_json": lines})
    return warehouse.nested_modeled.table("label_current")
