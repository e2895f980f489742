"""Named Parquet tables and views that can be replaced without exposing partial writes.

New data is written to a new version directory, and the catalog entry is updated once the write
has committed. An interrupted job therefore leaves the previous version in place, and a table can
be replaced by a query that reads it. Older versions are retained for queries still reading them.

Tables that must be published together or audited first are written in a draft
(write-audit-publish). Their directories are suffixed with the draft id and become visible only
once the draft's publish marker file exists.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linernotes.concurrency import run_concurrently_by_key, run_concurrently
from linernotes.errors import CatalogError, TableExistsError, TableNotFoundError
from linernotes.storage import filesystem
from linernotes.storage.scratch import new_scratch_path, write_and_read
from linernotes.storage.series import VersionedDirectory

# The layers that store the flat and nested catalogs.
CATALOG_LAYERS = frozenset(
    {"flat_staging", "flat_modeled", "nested_staging", "nested_modeled"}
)


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid table or namespace name.")
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_publish_marker_path(root: str, draft_id: str) -> str:
    return f"{root}/_published/{draft_id}"


class Layer:
    """A directory of tables, exposed as a catalog namespace once :meth:`listed` is called."""

    _draft_id = ""

    def __init__(self, spark: SparkSession, namespace: str, folder: str) -> None:
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        self.folder = folder
        self._is_listed = False
        self._registered: dict[str, str] = {}

    def listed(self) -> "Layer":
        """Create the namespace if it is missing, and register every table written from now on."""
        if not self._is_listed:
            spark, name = self.spark, self.namespace
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(self.folder)}"
            )
            location = unquote(spark.catalog.getDatabase(name).locationUri)
            if filesystem.qualify_path(spark, location) != self.folder:
                raise CatalogError(
                    f"Namespace {name} belongs to {location}; choose another name."
                )
            self._is_listed = True
        return self

    def full_name(self, name: str) -> str:
        """Return the qualified SQL name of a table or view, registering the table if needed."""
        full_name = self._catalog_name(name)
        is_unregistered = self.has_table(name) and not self.spark.catalog.tableExists(
            full_name
        )
        return self.register(name) if is_unregistered else full_name

    def has_table(self, name: str) -> bool:
        """Return whether the table has a visible, committed version."""
        return self._latest(name) is not None

    def register(self, name: str) -> str:
        """Register the table's current version in the catalog and return its qualified name.

        Storage is the source of truth, so this also works in a session with an empty catalog.
        """
        folder = self._current_folder(name)
        if self._registered.get(name) != folder:
            self._point(name, folder, self.spark.read.parquet(folder).schema)
        return self._catalog_name(name)

    def table(self, name: str) -> DataFrame:
        """Read the table's current version."""
        if self._is_listed:
            return self.spark.table(self.register(name))
        return self.spark.read.parquet(self._current_folder(name))

    def create(self, name: str, df: DataFrame) -> DataFrame:
        """Create a table from ``df`` and return the stored rows; fail if the table exists."""
        self.require_absent(name)
        return self.replace(name, df)

    def require_absent(self, *names: str) -> None:
        """Raise ``TableExistsError`` if any of the tables exists."""
        existing_tables = [name for name in names if self.has_table(name)]
        if existing_tables:
            raise TableExistsError(
                f"{self.namespace} already holds {', '.join(existing_tables)}."
            )

    def replace(
        self, name: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        """Create or replace the table and return the stored rows.

        If ``schema`` is given, columns are selected by name, then reordered and cast to match it.
        """
        if schema:
            df = df.select(*schema.names).to(schema)
        folder = self._versions(name).new_folder(
            self._draft_id and f"-{self._draft_id}"
        )
        stored_df = write_and_read(df, folder)
        if self._is_listed or self.spark.catalog.databaseExists(self.namespace):
            self._point(name, folder, stored_df.schema)
        return stored_df

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace` on several tables concurrently and return the results by name."""
        return run_concurrently_by_key(
            self.spark, tables, lambda name: self.replace(name, tables[name])
        )

    def publish_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a persistent view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._catalog_name(name)} AS {query}")
        return self.spark.table(self._catalog_name(name))

    def superseded_folders(self, name: str) -> list[str]:
        """Return directories older than the current version, which a retention job may expire."""
        current_dir = self._latest(name)
        version_dirs = self._versions(name).folders()
        return version_dirs[: version_dirs.index(current_dir)] if current_dir else []

    def _catalog_name(self, name: str) -> str:
        return f"`{self.listed().namespace}`.`{_validate_identifier(name)}`"

    def _versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(
            self.spark, f"{self.folder}/{_validate_identifier(name)}"
        )

    def _is_visible(self, folder: str) -> bool:
        draft_id = folder.rpartition("/")[2].partition("-")[2]
        marker_path = _get_publish_marker_path(self.folder.rpartition("/")[0], draft_id)
        return draft_id in ("", self._draft_id) or filesystem.exists(
            self.spark, marker_path
        )

    def _latest(self, name: str) -> str | None:
        return next(filter(self._is_visible, self._versions(name).finished()), None)

    def _current_folder(self, name: str) -> str:
        folder = self._latest(name)
        if folder is None:
            raise TableNotFoundError(f"{self.folder} holds no table {name}.")
        return folder

    def _point(self, name: str, folder: str, schema: StructType) -> None:
        table = self._catalog_name(name)
        catalog = self.spark.catalog
        table_exists = catalog.tableExists(table)
        if table_exists and catalog.getTable(table).tableType != "EXTERNAL":
            raise CatalogError(f"{table} exists and was not written by this library.")
        if (
            table_exists
            and self.spark.table(table).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(folder)}"
            )
        else:
            if table_exists:
                self.spark.sql(f"DROP TABLE {table}")
            catalog.createTable(table, path=folder, source="parquet", schema=schema)
        self._registered[name] = folder


class _DraftLayer(Layer):
    """A layer that reads its draft's own writes and defers catalog updates until publication."""

    def __init__(self, live_layer: Layer, draft_id: str) -> None:
        super().__init__(live_layer.spark, live_layer.namespace, live_layer.folder)
        self._draft_id = draft_id
        self._written: dict[str, DataFrame] = {}
        self.catalog_updates: dict[str, Callable[[], None]] = {}

    def table(self, name: str) -> DataFrame:
        if name in self._written:
            return self._written[name]
        return self.spark.read.parquet(self._current_folder(name))

    def replace(
        self, name: str, df: DataFrame, schema: StructType | None = None
    ) -> DataFrame:
        self._written[name] = super().replace(name, df, schema)
        return self._written[name]

    def _point(self, name: str, folder: str, schema: StructType) -> None:
        self.catalog_updates[name] = partial(super()._point, name, folder, schema)


class Warehouse:
    """The layers of the flat and nested catalogs under one root directory.

    Namespaces are named ``<name>_<layer>``, where ``name`` defaults to the root directory's name.
    Without a root, a new directory in the shared scratch space is used. Its layers are registered
    in the catalog only when a job requests their qualified names, so one-off runs do not clutter a
    shared metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        self.spark = spark
        self._is_scratch = not root
        self.root = filesystem.qualify_path(
            spark, root or new_scratch_path(spark, "scratch")
        )
        self.name = name or re.sub(
            r"[^a-z0-9]", "_", self.root.rpartition("/")[2].lower()
        )

    def layer(self, layer_name: str) -> Layer:
        layer = Layer(
            self.spark, f"{self.name}_{layer_name}", f"{self.root}/{layer_name}"
        )
        return layer if self._is_scratch else layer.listed()

    @contextmanager
    def draft(self) -> Iterator["Warehouse"]:
        """Yield a draft warehouse whose writes are published when the ``with`` block succeeds.

        New tables can be read and audited inside the block. If it fails or the job is interrupted,
        all previous tables stay live. Drafts cannot be nested, and views are published outside them.
        """
        draft = _Draft(self)
        yield draft
        draft.publish()

    @cached_property
    def flat_staging(self) -> Layer:
        return self.layer("flat_staging")

    @cached_property
    def flat_modeled(self) -> Layer:
        return self.layer("flat_modeled")

    @cached_property
    def flat_repaired(self) -> Layer:
        return self.layer("flat_repaired")

    @cached_property
    def nested_staging(self) -> Layer:
        return self.layer("nested_staging")

    @cached_property
    def nested_modeled(self) -> Layer:
        return self.layer("nested_modeled")

    @cached_property
    def reporting(self) -> Layer:
        return self.layer("reporting")

    @property
    def snapshot_folder(self) -> str:
        return f"{self.root}/snapshots"

    def stream_folder(self, name: str) -> str:
        """Return the directory for a streaming job's output table and checkpoint."""
        return f"{self.root}/streams/{name}"


class _Draft(Warehouse):
    def __init__(self, live_warehouse: Warehouse) -> None:
        super().__init__(live_warehouse.spark, live_warehouse.root, live_warehouse.name)
        self._live = live_warehouse
        self._id = uuid.uuid4().hex[:16]
        self._layers: dict[str, _DraftLayer] = {}

    def layer(self, layer_name: str) -> Layer:
        layer = _DraftLayer(self._live.layer(layer_name), self._id)
        return self._layers.setdefault(layer_name, layer)

    def publish(self) -> None:
        filesystem.create_empty_file(
            self.spark, _get_publish_marker_path(self.root, self._id)
        )
        updates = (layer.catalog_updates.values() for layer in self._layers.values())
        run_concurrently(
            self.spark,
            *(update for layer_updates in updates for update in layer_updates),
        )
