"""Write a table and check key uniqueness."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linernotes.operators.integrity import count_ids
from linernotes.storage.warehouse import Layer

log = logging.getLogger(__name__)


class StoredTable(NamedTuple):
    """A written table with its row count and distinct id count."""

    rows: DataFrame
    n_rows: int
    n_ids: int

    @property
    def is_key(self) -> bool:
        return self.n_rows == self.n_ids


def store_checked(
    layer: Layer, name: str, rows: DataFrame, key: str, schema: StructType | None = None
) -> StoredTable:
    """Overwrite a table, then compare its row count with its distinct id count.

    Deliveries overlap, so duplicate ids are kept and logged as a warning.
    """
    written_df = layer.replace(name, rows, schema)
    stored = StoredTable(written_df, *count_ids(written_df, key).first())
    log.log(
        logging.INFO if stored.is_key else logging.WARNING,
        "%s.%s has %d rows and %d distinct %s values.",
        layer.namespace,
        name,
        stored.n_rows,
        stored.n_ids,
        key,
    )
    return stored
