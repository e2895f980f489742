"""Run vectorised Python inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.ragged import is_run_start

Tool = TypeVar("Tool")

# Bytes of text a task processes at once. Intermediate arrays use up to 30 times as much memory.
SLICE_BYTES = 2 * 2**20


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the first item, is below ``limit``."""
    starts = np.flatnonzero(
        is_run_start(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``slice_bytes``, keeping each text intact."""
    return slices_by_size(pc.binary_length(texts).to_numpy(), slice_bytes)


def _release_memory() -> None:
    """Release unused memory to the operating system.

    Arrow and NumPy allocate from separate heaps, so a worker would otherwise retain the peak
    allocation of each.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches by applying :func:`text_slices` to their ``text`` column."""
    for batch in batches:
        yield from (batch[s] for s in text_slices(batch["text"], slice_bytes))
        _release_memory()


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_cols)`` in an Arrow UDF. The texts must not be null."""

    def apply_in_slices(texts: pa.Array, *other_cols: pa.Array) -> pa.Array:
        slices = text_slices(texts, slice_bytes)
        results = [
            func(texts[s], *(column[s] for column in other_cols)) for s in slices
        ]
        _release_memory()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_slices, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.record_batch(fields).to_struct_array()


def once_per_worker(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory(*args)`` once per worker and caches it across tasks.

    The arguments are broadcast, so they must be plain values of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"inputs": args})

    def get_resource() -> Tool:
        worker_state = broadcast.value
        if "tool" not in worker_state:
            worker_state["tool"] = factory(*worker_state["inputs"])
        return worker_state["tool"]

    return get_resource
