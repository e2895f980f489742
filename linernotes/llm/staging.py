"""Materialize intermediate results for jobs with corpus-sized shuffles."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from linernotes.session import temporary_settings
from linernotes.storage.scratch import (
    materialize,
    materialize_measured,
    scratch_folder,
    write_and_read,
)

_STEP_SETTINGS = {
    # Without this, shuffle files remain on executor disks until they are garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "15m",
}


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize like :func:`settle` and also return aggregates computed in the same pass."""
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize_measured(df, **metrics)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`settle` for large tables only needed inside the ``with`` block."""
    table_ids = count()
    with scratch_folder(spark, "work") as folder:

        def materialize_temp(df: DataFrame) -> DataFrame:
            with temporary_settings(spark, _STEP_SETTINGS):
                return write_and_read(df, f"{folder}/{next(table_ids)}")

        yield materialize_temp
