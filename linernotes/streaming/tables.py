"""Parquet tables that ingest streaming micro-batches without a full rewrite per batch.

A table consists of its latest ``-base`` directory plus all later ``-changes`` directories. Partial
output from an interrupted batch is ignored, and replaying a batch is idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.operators import versions
from linernotes.operators.ordering import build_range_filter
from linernotes.storage import filesystem
from linernotes.storage.series import VersionedDirectory

# Compact changes into a new base once they exceed this fraction of its size. The minimum directory
# count keeps consecutive large batches from rewriting the table every time. Reaching the maximum
# count triggers compaction regardless of size.
COMPACTION_SIZE_RATIO = 0.25
COMPACTION_MIN_DIRS = 4
COMPACTION_MAX_DIRS = 200


@dataclass(frozen=True)
class _CompactingTable:
    spark: SparkSession
    folder: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        active_dirs = self._live_folders()
        if not active_dirs:
            return self.spark.createDataFrame([], self.schema).limit(0)
        base_dir, *change_dirs = active_dirs
        return (
            self._apply(change_dirs, base_dir) if change_dirs else self._scan(base_dir)
        )

    def _apply(self, change_dirs: Sequence[str], base_dir: str) -> DataFrame:
        return self._scan(base_dir, *change_dirs)

    def _folded(self, change_dirs: Sequence[str], base_dir: str) -> DataFrame:
        return self._apply(change_dirs, base_dir)

    def _add(self, df: DataFrame, active_dirs: Sequence[str]) -> None:
        versioned_dir = VersionedDirectory(self.spark, self.folder)
        output_dir = versioned_dir.new_folder("-changes" if active_dirs else "-base")
        df.write.parquet(output_dir)
        base_dir, *change_dirs = *active_dirs, output_dir
        should_compact = len(change_dirs) >= COMPACTION_MIN_DIRS and self._are_large(
            change_dirs, base_dir
        )
        if should_compact or len(change_dirs) >= COMPACTION_MAX_DIRS:
            self._folded(change_dirs, base_dir).write.parquet(
                versioned_dir.new_folder("-base")
            )

    def _are_large(self, change_dirs: Sequence[str], base_dir: str) -> bool:
        changed_bytes = sum(
            filesystem.size_in_bytes(self.spark, path) for path in change_dirs
        )
        return changed_bytes > COMPACTION_SIZE_RATIO * filesystem.size_in_bytes(
            self.spark, base_dir
        )

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _live_folders(self) -> list[str]:
        """Return the latest committed base directory, then later committed change directories."""
        active_dirs = []
        for path in VersionedDirectory(self.spark, self.folder).finished():
            active_dirs.append(path)
            if path.endswith("-base"):
                break
        return active_dirs[::-1]


@dataclass(frozen=True)
class DistinctTable(_CompactingTable):
    """Append-only table of distinct rows. Files are sorted by the integer column ``key``."""

    key: str | None = None

    def insert(self, df: DataFrame, keys_df: DataFrame | None = None) -> None:
        """Append the rows of ``df`` that are not yet in the table. ``df`` must be deduplicated.

        If given, ``keys_df`` must contain every ``key`` value in ``df`` and no nulls. The scan is
        then pruned to the ranges around those keys, and a small key set avoids shuffling the table.
        """
        if active_dirs := self._live_folders():
            existing_df = self._scan(*active_dirs)
            if keys_df is not None:
                existing_df = existing_df.filter(
                    build_range_filter(keys_df, self.key)
                ).join(keys_df, self.key, "left_semi")
            df = versions.find_new_rows(df, existing_df)
        self._add(df.sortWithinPartitions(self.key) if self.key else df, active_dirs)

    def _folded(self, change_dirs: Sequence[str], base_dir: str) -> DataFrame:
        df = self._scan(base_dir, *change_dirs)
        return df.orderBy(self.key, F.xxhash64(*df.columns)) if self.key else df


@dataclass(frozen=True)
class KeyedTable(_CompactingTable):
    """Table that keeps the latest row per key by ``order``, regardless of arrival order."""

    keys: Sequence[str]
    order: Sequence[str]

    def upsert(self, batch_df: DataFrame) -> None:
        """Write the batch's latest row per key. A newer existing row takes precedence on read."""
        self._add(
            versions.latest_per_key(batch_df, self.keys, self.order),
            self._live_folders(),
        )

    def _apply(self, change_dirs: Sequence[str], base_dir: str) -> DataFrame:
        if self._are_large(change_dirs, base_dir):
            return versions.latest_per_key(
                self._scan(base_dir, *change_dirs), self.keys, self.order
            )
        return versions.upsert(
            self._scan(base_dir), self._scan(*change_dirs), self.keys, self.order
        )
