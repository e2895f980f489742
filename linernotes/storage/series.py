"""Versioned output directories, where only committed versions are read.

Every write goes to a new directory, so nothing is overwritten or deleted, and partial output from
an interrupted job is never read. This makes tables safe to replace and streams safe to restart.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from linernotes.storage import filesystem

_VERSION_DIR_PATTERN = re.compile(r"v([0-9]{8})(?:-\w+)?")


@dataclass(frozen=True)
class VersionedDirectory:
    """Version directories (``v00000001``, ``v00000002``, ...) in ``root``. Single writer only."""

    spark: SparkSession
    root: str

    def folders(self) -> list[str]:
        """Return all version directories, committed or not, oldest first."""
        return [f"{self.root}/{match[0]}" for match in self._names()]

    def finished(self) -> Iterator[str]:
        """Yield the committed version directories, newest first."""
        for version_dir in reversed(self.folders()):
            if filesystem.is_committed(self.spark, version_dir):
                yield version_dir

    def latest(self) -> str | None:
        """Return the latest committed version directory, or ``None`` if there is none."""
        return next(self.finished(), None)

    def new_folder(self, suffix: str = "") -> str:
        """Return the path for the next version."""
        next_version = max((int(match[1]) for match in self._names()), default=0) + 1
        return f"{self.root}/v{next_version:08d}{suffix}"

    def _names(self) -> Iterator[re.Match]:
        return filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                filesystem.list_dir(self.spark, self.root),
            ),
        )
