"""Backfill missing rows for parent labels that are referenced by name."""

from pyspark.sql import DataFrame

from linernotes.catalog.hierarchy import backfill_parents, generate_parent_ids
from linernotes.operators.integrity import ForeignKey, audit_foreign_keys, audit_key
from linernotes.storage.warehouse import Layer

_LABEL_FOREIGN_KEYS = [
    ForeignKey("label_final", "par_id", "label_final", "label_id"),
    ForeignKey("label_url", "label_id", "label_final", "label_id"),
]


def repair_labels(modeled: Layer, label: DataFrame) -> DataFrame:
    """Write the generated ids to ``label_parent_ids`` and the repaired labels to ``label_final``.

    The source table is not modified, so a rerun starts from the same rows and generates the
    same ids.
    """
    parent_ids_df = modeled.replace("label_parent_ids", generate_parent_ids(label))
    return modeled.replace("label_final", backfill_parents(label, parent_ids_df))


def audit_repair(modeled: Layer, label_final: DataFrame, label_url: DataFrame) -> None:
    """Write audits of the repaired table's primary key and the foreign keys that reference it."""
    tables = {"label_final": label_final, "label_url": label_url}
    modeled.replace_all(
        {
            "label_final_key_audit": audit_key(label_final, "label_id"),
            "label_final_link_audit": audit_foreign_keys(tables, _LABEL_FOREIGN_KEYS),
        }
    )
