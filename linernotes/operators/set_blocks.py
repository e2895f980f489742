"""Executor-side matching that counts the tokens shared between the sets of two blocks.

A block holds ``items``, their ``sizes``, and an inverted index: all ``tokens`` in ascending order,
with the index of each token's set in ``owners``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

# Flush the output buffer once it reaches this many rows.
OUTPUT_ROWS = 2_000


def _field_to_numpy(block: pa.StructScalar, field: str) -> np.ndarray:
    return block[field].values.to_numpy(zero_copy_only=False)


def _candidate_pairs(
    left: pa.StructScalar, right: pa.StructScalar, thresholds: np.ndarray
) -> tuple:
    """Return indices and Jaccard similarity of pairs that may meet their left set's threshold."""
    left_tokens = _field_to_numpy(left, "tokens")
    right_tokens = _field_to_numpy(right, "tokens")
    starts = np.searchsorted(right_tokens, left_tokens)
    counts = np.searchsorted(right_tokens, left_tokens, "right") - starts
    match_idx = np.arange(counts.sum()) + np.repeat(
        starts - np.cumsum(counts) + counts, counts
    )

    left_sizes = _field_to_numpy(left, "sizes")
    right_sizes = _field_to_numpy(right, "sizes")
    n_right = len(right_sizes)
    pair_idx = (
        np.repeat(_field_to_numpy(left, "owners") * n_right, counts)
        + _field_to_numpy(right, "owners")[match_idx]
    )
    overlap = np.bincount(pair_idx, minlength=len(left_sizes) * n_right)
    min_overlap = np.maximum(np.floor(thresholds * left_sizes), 1).astype(overlap.dtype)
    pair_idx = np.flatnonzero(overlap.reshape(-1, n_right) >= min_overlap[:, None])
    left_idx, right_idx = np.divmod(pair_idx, n_right)
    return (
        left_idx,
        right_idx,
        overlap[pair_idx]
        / (left_sizes[left_idx] + right_sizes[right_idx] - overlap[pair_idx]),
    )


def _find_best_matches(block_pairs: Iterable[pa.StructScalar]) -> pa.RecordBatch:
    """Return each left set's best matches across block pairs that share the same left block."""
    max_similarity, candidates = None, []
    for pair in block_pairs:
        left, right = pair["left"], pair["right"]
        max_similarity = (
            np.zeros(len(left["sizes"])) if max_similarity is None else max_similarity
        )
        left_idx, right_idx, similarity = _candidate_pairs(left, right, max_similarity)
        np.maximum.at(max_similarity, left_idx, similarity)
        best_idx = np.flatnonzero(similarity == max_similarity[left_idx])
        candidates.append(
            (
                left_idx[best_idx],
                similarity[best_idx],
                right["items"].values.take(right_idx[best_idx]),
            )
        )
    left_idx, similarity, right_items = zip(*candidates)
    left_idx = np.concatenate(left_idx)
    similarity = np.concatenate(similarity)
    columns = [
        left["items"].values.take(left_idx),
        similarity,
        pa.concat_arrays(right_items),
    ]
    matches = pa.record_batch(columns, names=["left_item", "similarity", "right_item"])
    return matches.filter(similarity == max_similarity[left_idx])


def nearest_in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the best matches for each run of ``(scope, left_block, left, right)`` rows.

    A run is a group of consecutive rows with the same ``scope`` and ``left_block``.
    """
    block_pairs = (pair for batch in batches for pair in batch.to_struct_array())
    buffer, n_rows = [], 0
    for _, group in groupby(
        block_pairs, lambda pair: (pair["scope"], pair["left_block"])
    ):
        if matches := _find_best_matches(group):
            buffer.append(matches)
            n_rows += len(matches)
        if n_rows >= OUTPUT_ROWS:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
