"""Write a copy of the flat catalogue with primary and foreign key violations repaired."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from linernotes.catalog import key_repair
from linernotes.catalog.audits import flat_foreign_keys, flat_primary_keys
from linernotes.concurrency import run_concurrently_by_key
from linernotes.errors import KeyViolationError
from linernotes.schemas.flat import ENTITIES
from linernotes.storage.scratch import materialize
from linernotes.storage.warehouse import Layer, Warehouse


def _validate_repaired_keys(layer: Layer, tables: Mapping[str, DataFrame]) -> None:
    audits = {
        "primary_key_audit": flat_primary_keys(tables.get, ENTITIES),
        "foreign_key_audit": flat_foreign_keys(tables.get, key_repair.REFERENCES),
    }
    pk_audit_df, fk_audit_df = layer.replace_all(audits).values()
    violations = [row.table_name for row in pk_audit_df.collect() if not row.is_key]
    violations += [
        f"{row.child_table}.{row.child_column}"
        for row in fk_audit_df.collect()
        if row.n_orphans
    ]
    if violations:
        raise KeyViolationError(
            f"The repair left broken keys in {', '.join(sorted(violations))}."
        )


def repair_keys(
    warehouse: Warehouse,
    entities: Mapping[str, DataFrame],
    lookup_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Overwrite the ``flat_repaired`` layer with the ten repaired entities; return ``repair_log``.

    Dropped rows are preserved in ``<entity>_dropped`` and nullified foreign keys in
    ``cleared_values``. The tables are committed together, and only if all key audits pass.
    """

    def deduplicate_entity(name: str) -> DataFrame:
        return materialize(key_repair.get_latest_records(name, entities[name]))

    deduplicated = run_concurrently_by_key(
        warehouse.spark, ENTITIES, deduplicate_entity
    )
    with warehouse.draft() as draft:
        layer = draft.flat_repaired
        dangling_df = layer.replace(
            "cleared_values", key_repair.dangling_cells(deduplicated | lookup_tables)
        )

        def repair_entity(name: str) -> DataFrame:
            repaired_df = key_repair.nullify_dangling_references(
                name, deduplicated[name], dangling_df
            )
            dropped_df = key_repair.get_dropped_records(
                name, entities[name], deduplicated[name]
            )
            layer.replace(name, repaired_df, ENTITIES[name].modeled_schema)
            layer.replace(f"{name}_dropped", dropped_df)
            return repaired_df

        repaired = run_concurrently_by_key(warehouse.spark, ENTITIES, repair_entity)
        _validate_repaired_keys(
            layer, {name: layer.table(name) for name in ENTITIES} | lookup_tables
        )
        return layer.replace("repair_log", key_repair.repair_log(repaired))
