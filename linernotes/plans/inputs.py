"""Read plan inputs from a directory of staged tables or a warehouse populated by the build jobs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.catalog import modeling
from linernotes.errors import TableNotFoundError
from linernotes.schemas.flat import FLAT_TABLES
from linernotes.sources.lines import unpack_files
from linernotes.sources.staged import StagedData, clean_with_staged_column
from linernotes.storage import filesystem
from linernotes.storage.scratch import new_scratch_path
from linernotes.storage.warehouse import CATALOG_LAYERS, Warehouse
from linernotes.streaming.arrivals import replay_rows, replay_table


class Inputs(StagedData):
    """Staged data and the derived datasets shared by multiple plans."""

    def trusted(self, kind: str) -> DataFrame:
        """Return the ``artist`` or ``label`` documents that pass the quality filter."""
        return modeling.trusted(self.documents(kind))

    def modeled(self, table: str) -> DataFrame:
        """Build a relational table of the nested catalogue from the trusted documents."""
        model = modeling.MODELED_TABLES[table]
        return model.build(self.trusted(model.kind))

    def files(self, feed: str) -> str:
        """Unpack the feed's archived files into a new scratch directory and return its path."""
        return unpack_files(self.lines(feed), new_scratch_path(self.spark, feed))

    def replay(
        self, entity: str, columns: Sequence[str], landing_dir: str
    ) -> DataFrame:
        """Replay the given columns of a staged flat entity as a multi-batch stream."""
        schema = self.raw(entity).select(*columns).schema
        return replay_table(
            self.spark, self._path(f"flat_{entity}"), schema, landing_dir
        )


class WarehouseInputs(Inputs):
    """Warehouse-backed inputs. Typed tables are materialized, which enables predicate pushdown."""

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.folder)

    def lines(self, feed: str) -> DataFrame:
        raise TableNotFoundError(
            f"{self.folder} is a warehouse and archives no {feed} lines."
        )

    def raw(self, table: str) -> DataFrame:
        fields = FLAT_TABLES[table].staged_schema
        staged = self.warehouse.flat_staging.table(table)
        return staged.select(
            *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields)
        )

    def typed(self, table: str) -> DataFrame:
        return self.warehouse.flat_modeled.table(table)

    def versions(self, entity: str) -> DataFrame:
        # Staging does not preserve line order, so all entities order versions by last update time.
        parsed = self.raw(entity).withColumn(
            "last_up", F.col("last_up").try_cast("timestamp_ntz")
        )
        return clean_with_staged_column(parsed, entity, "last_up")

    def documents(self, kind: str) -> DataFrame:
        return self.warehouse.nested_staging.table(kind).drop("file_name")

    def replay(
        self, entity: str, columns: Sequence[str], landing_dir: str
    ) -> DataFrame:
        # A reload changes the table's location, so a resumable stream must read from a copy.
        return replay_rows(self.raw(entity).select(*columns), landing_dir)


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Open ``data_dir`` as a warehouse if it has any catalog layer, otherwise as staged tables."""
    is_warehouse = not CATALOG_LAYERS.isdisjoint(filesystem.list_dir(spark, data_dir))
    return (WarehouseInputs if is_warehouse else Inputs)(spark, data_dir)
