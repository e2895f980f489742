"""Shared scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linernotes.concurrency import run_concurrently
from linernotes.errors import CatalogError
from linernotes.storage import filesystem

SCRATCH_DIR_CONF_KEY = "spark.checkpoint.dir"


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="linernotes-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{Path(temp_dir).as_posix()}"


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] == "local":
        return _get_local_scratch_dir()
    raise CatalogError(
        f"Set {SCRATCH_DIR_CONF_KEY} to a folder that all executors can reach."
    )


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_shared_scratch_dir(spark)}/{purpose}_{uuid.uuid4().hex[:16]}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory in shared scratch space and delete it on context exit."""
    scratch_dir = new_scratch_path(spark, purpose)
    fs, hadoop_path = filesystem.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet directory and read them back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    Unlike a checkpoint, a Parquet copy is compressed, supports column pruning and has accurate
    size statistics, which Spark uses to decide whether to broadcast one side of a join.
    """
    return write_and_read(rows, new_scratch_path(rows.sparkSession, "step"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def materialize_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return aggregate metrics observed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get
