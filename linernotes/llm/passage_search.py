"""Use fingerprinting to find the passages that each document repeats from earlier documents.

Every sliding window of words is hashed and bucketed by that hash. Among documents that share a
hash, the one with the smallest id is the *source* of the others. Matches that are consecutive in
both documents are then merged into passages. There is one record per word of the corpus, so records
are packed into binary cells for the shuffle. Windows are also deduplicated map-side to limit skew:
even a passage shared by a third of all documents adds only one record per window and input batch.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.ragged import (
    is_run_start,
    pack_bytes,
    duplicate_indices,
    unpack_bytes,
)
from linernotes.llm.staging import settle, working_tables
from linernotes.llm.tasks import text_batches
from linernotes.llm.words import Words, mix64
from linernotes.operators.sets import union_all
from linernotes.session import shuffle_partitions

# Bytes of text per hashing batch and per bucket, which is under a million windows.
BUCKET_TEXT_BYTES = 4 * 2**20

# Longer passages are split at fixed source offsets, so that duplicates produce the same segments.
MAX_PASSAGE_WINDOWS = 256

# Only windows with the same ``strand`` (normally the text's hash) can be merged. A window repeated
# under one doc_id gets its own strand, so it is searched separately and every occurrence is found.
_WINDOW_DTYPE = np.dtype(
    [("hash", "<u8"), ("word", "<u4"), ("strand", "<u4"), ("doc_id", "<i8")]
)
_MATCH_DTYPE = np.dtype(
    [("word", "<u4"), ("diagonal", "<u4"), ("doc_id", "<i8"), ("source_id", "<i8")]
)

_BUCKET_SCHEMA = "bucket int, matched boolean, records binary"
_PASSAGE_SCHEMA = "doc_id bigint, source_id bigint, first_word int, n_words int"


def _pack_records(
    records: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(is_run_start(buckets[order]))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int32),
            "matched": np.full(len(starts), records.dtype == _MATCH_DTYPE),
            "records": pack_bytes(records.take(order), np.append(starts, len(records))),
        }
    )


def _pack_matches(matches: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    return _pack_records(matches, mix64(matches["doc_id"]), n_buckets)


def _unpack_records(cells: pa.Table, kind: np.dtype) -> np.ndarray:
    mask = cells["matched"].to_numpy() == (kind == _MATCH_DTYPE)
    return (
        unpack_bytes(cells["records"].filter(mask).combine_chunks())[0]
        .view(kind)
        .copy()
    )


def _match_to_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the earliest window per hash, and a match for each later document."""
    indices = duplicate_indices(np.ascontiguousarray(windows["hash"]))
    indices = indices[
        np.lexsort((windows["doc_id"][indices], windows["hash"][indices]))
    ]
    duplicates = windows.take(indices)
    is_new_hash = is_run_start(duplicates["hash"])
    is_new_doc = is_run_start(duplicates["hash"], duplicates["doc_id"])
    is_repeated = ~np.roll(is_new_doc, -1)
    duplicates["strand"][is_repeated] = windows["strand"][indices[is_repeated]] = (
        duplicates["hash"][is_repeated] >> 32
    )

    is_later = is_new_doc & ~is_new_hash
    later = duplicates.compress(is_later)
    source = duplicates.compress(is_new_hash).take(np.cumsum(is_new_hash)[is_later] - 1)
    matches = np.empty(len(later), _MATCH_DTYPE)
    matches["word"] = source["word"]
    matches["diagonal"] = (
        later["strand"] + 2 * source["strand"] + later["word"] - source["word"]
    )
    matches["doc_id"], matches["source_id"] = later["doc_id"], source["doc_id"]
    is_earliest = np.ones(len(windows), bool)
    is_earliest[indices] = is_new_hash
    return is_earliest, matches.take(np.argsort(indices[is_later]))


def _fingerprint_windows(
    batches: Iterable[pa.RecordBatch],
    width: int,
    n_buckets: int,
    share: int,
    n_shares: int,
) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, BUCKET_TEXT_BYTES):
        words = Words.from_texts(batch["text"])
        all_windows = words.windows(width)
        shard_indices = np.flatnonzero(all_windows.hashes % n_shares == share)
        text_indices = all_windows.texts[shard_indices]
        windows = np.empty(len(shard_indices), _WINDOW_DTYPE)
        windows["hash"] = all_windows.hashes[shard_indices]
        windows["word"] = all_windows.starts[shard_indices] - words.bounds[text_indices]
        windows["strand"] = batch["strand"].to_numpy()[text_indices]
        windows["doc_id"] = batch["doc_id"].to_numpy()[text_indices]
        is_earliest, matches = _match_to_earliest(windows)
        windows = windows.compress(is_earliest)
        yield _pack_records(windows, windows["hash"] // n_shares, n_buckets)
        yield _pack_matches(matches, n_buckets * n_shares)


def _match_bucket(cells: pa.Table, n_buckets: int) -> pa.Table:
    _, matches = _match_to_earliest(_unpack_records(cells, _WINDOW_DTYPE))
    map_side_matches = cells.filter(cells["matched"]).to_batches()
    return pa.Table.from_batches([_pack_matches(matches, n_buckets), *map_side_matches])


def _merge_matches_into_passages(cells: pa.Table, width: int) -> pa.Table:
    matches = _unpack_records(cells, _MATCH_DTYPE)
    group_keys = ("diagonal", "source_id", "doc_id")
    matches = matches.take(
        np.lexsort([matches[field] for field in ("word", *group_keys)])
    )
    positions = matches["word"].astype(np.int32)
    run_keys = (positions - np.arange(len(positions)), positions // MAX_PASSAGE_WINDOWS)
    starts = np.flatnonzero(
        is_run_start(*run_keys, *(matches[field] for field in group_keys))
    )
    return pa.table(
        {
            "doc_id": matches["doc_id"][starts],
            "source_id": matches["source_id"][starts],
            "first_word": positions[starts],
            "n_words": (np.diff(starts, append=len(positions)) + width - 1).astype(
                np.int32
            ),
        }
    )


def recurring_passages(texts: DataFrame, width: int, scans: int) -> DataFrame:
    """Find the passages of source documents that are repeated in later documents.

    Returns ``(doc_id, source_id, first_word, n_words)``, with word positions in the source.

    ``texts`` must have non-null ``doc_id`` and ``text`` columns. Barring 64-bit hash collisions,
    the occurrences of a document's passages cover exactly the windows it shares with earlier
    documents. Each of the ``scans`` processes one shard of the hashes, then frees its shuffle space.
    """
    spark = texts.sparkSession
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The shuffle between buckets is all-to-all, so use only as many as memory and cores require.
    n_cores = spark.sparkContext.defaultParallelism
    target_buckets = max(math.ceil(n_bytes / BUCKET_TEXT_BYTES / scans), 4 * n_cores)
    n_tasks = min(target_buckets, shuffle_partitions(spark))
    n_buckets = n_tasks * round(target_buckets / n_tasks)
    # Sort so a retried task produces the same batches; otherwise attempts would be inconsistent.
    sorted_texts = texts.withColumn("strand", F.hash("text")).sortWithinPartitions(
        "doc_id", "strand"
    )

    def apply_per_bucket(cells: DataFrame, func: Callable, schema: str) -> DataFrame:
        # Buckets are equally sized, so round-robin assignment balances better than hashing.
        buckets = cells.repartitionById(n_tasks, "bucket").groupBy("bucket")
        return buckets.applyInArrow(lambda bucket: func(bucket), schema)

    def find_matches(share: int) -> DataFrame:
        scan_fn = partial(
            _fingerprint_windows,
            width=width,
            n_buckets=n_buckets,
            share=share,
            n_shares=scans,
        )
        match_fn = partial(_match_bucket, n_buckets=n_buckets * scans)
        return apply_per_bucket(
            sorted_texts.mapInArrow(scan_fn, _BUCKET_SCHEMA), match_fn, _BUCKET_SCHEMA
        )

    with working_tables(spark) as stage:
        matches = union_all(stage(find_matches(share)) for share in range(scans))
        return settle(
            apply_per_bucket(
                matches,
                partial(_merge_matches_into_passages, width=width),
                _PASSAGE_SCHEMA,
            )
        )
