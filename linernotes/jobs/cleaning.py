"""Clean staged flat tables into the modeled layer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from linernotes.concurrency import run_concurrently
from linernotes.errors import UnreadableValueError
from linernotes.jobs.storing import StoredTable, store_checked
from linernotes.operators.cleaning import (
    find_cast_rejects,
    clean,
    cleaning_stages,
    project_model,
)
from linernotes.schemas.flat import LOOKUP_TABLES, FlatTable
from linernotes.storage.scratch import materialize
from linernotes.storage.snapshots import snapshot_stages
from linernotes.storage.warehouse import Layer, Warehouse

# Maximum number of distinct uncastable values listed in a strict-mode error.
MAX_REJECTS_SHOWN = 5


def _validate_castable(name: str, staged_df: DataFrame, table: FlatTable) -> None:
    rejects = find_cast_rejects({name: (staged_df, table.modeled_schema)}).take(
        MAX_REJECTS_SHOWN
    )
    if rejects:
        examples = "; ".join(
            f"{r.column_name} = {r.bad_text!r} at id {r.first_id}" for r in rejects
        )
        raise UnreadableValueError(
            f"{name} holds values that are not integers, such as {examples}."
        )


def clean_table(
    warehouse: Warehouse,
    name: str,
    staged_df: DataFrame,
    table: FlatTable,
    strict: bool = False,
    snapshots: bool = False,
) -> StoredTable:
    """Overwrite the typed table ``name`` with the cleaned rows and check key uniqueness.

    ``strict`` raises before anything is written if a value cannot be cast to an integer.
    ``snapshots`` also writes each cleaning stage as text to a new timestamped warehouse folder.
    """
    if strict:
        _validate_castable(name, staged_df, table)
    schema = table.modeled_schema
    typed_df = clean(staged_df, schema)
    actions = [
        partial(
            store_checked, warehouse.flat_modeled, name, typed_df, table.key, schema
        )
    ]
    if snapshots:
        stages = cleaning_stages(staged_df, schema)
        actions.append(
            partial(snapshot_stages, stages, f"{warehouse.snapshot_folder}/{name}")
        )
    return run_concurrently(warehouse.spark, *actions)[0]


def clean_table_sample(
    warehouse: Warehouse, name: str, staged_df: DataFrame, table: FlatTable, n_rows: int
) -> StoredTable:
    """Clean ``n_rows`` arbitrary rows into ``<name>_trial``, with snapshots of the same sample."""
    sample_df = materialize(staged_df.limit(n_rows))
    return clean_table(warehouse, f"{name}_trial", sample_df, table, snapshots=True)


def model_code_lists(
    staged: Mapping[str, DataFrame], modeled: Layer, replace: bool = False
) -> dict[str, DataFrame]:
    """Write the modeled columns of each lookup table, leaving the values unchanged.

    Unless ``replace`` is set, nothing is written if any of the tables already exists.
    """
    if not replace:
        modeled.require_absent(*staged)
    return modeled.replace_all(
        {
            name: project_model(staged[name], LOOKUP_TABLES[name].modeled_schema)
            for name in staged
        }
    )
