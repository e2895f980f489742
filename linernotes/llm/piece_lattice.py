"""Tokenize a batch of words into subword pieces by suffix-array matching.

The words are concatenated and their suffixes sorted. A binary search for each vocabulary piece
finds the range of suffixes that start with it, which gives all of its occurrences at once. These
occurrences form the edges of a lattice. The edges are sorted by position and relaxed from left to
right, vectorized across all words, and the path is then recovered by backtracking.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from linernotes.llm.piece_merges import MergeRules
from linernotes.llm.ragged import (
    offsets_from_sizes,
    is_run_start,
    pack_lists,
    concat_ranges,
    unpack_bytes,
)
from linernotes.llm.tasks import text_slices

# Bytes of text per suffix array. Its keys and edges use about 200 times as much memory.
INDEX_BYTES = 2**17

# Sentinel bytes that never occur in UTF-8: a word terminator and an upper bound for prefix search.
_SEPARATOR, _BEYOND = 0xFE, b"\xff"


class PieceLattice:
    """Lattice-based subword tokenizer.

    ``byte_ids`` holds the ids of the 256 byte-fallback pieces for out-of-vocabulary characters.
    """

    def __init__(self, rules: MergeRules, byte_ids: list[int]):
        self._rules = rules
        self._byte_ids = np.array(byte_ids, np.int32)
        pieces, ids = zip(
            *sorted(
                (text.encode(), piece_id) for text, piece_id in rules.reachable.items()
            )
        )
        self._key = np.dtype(f"S{max(map(len, pieces)) + 1}")
        self._lowest = np.array(pieces, self._key)
        self._beyond = np.array([piece + _BEYOND for piece in pieces], self._key)
        self._ids = np.array(ids, np.int32)
        self._sizes = np.ones(max(*ids, *byte_ids) + 1, np.int32)
        self._sizes[self._ids] = [len(piece) for piece in pieces]

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every vocabulary match in ``text``."""
        # Suffixes only need to be sorted up to the length of the longest piece.
        key_size = self._key.itemsize
        char_starts = np.flatnonzero((text & 0xC0 != 0x80) & (text != _SEPARATOR))
        padded = np.append(text, np.full(key_size, _SEPARATOR, np.uint8))
        suffixes = (
            sliding_window_view(padded, key_size)[char_starts].view(self._key).ravel()
        )
        order = np.argsort(suffixes)
        suffix_array = char_starts[order]
        suffixes = suffixes[order]
        range_starts = np.searchsorted(suffixes, self._lowest)
        counts = np.searchsorted(suffixes, self._beyond) - range_starts
        return suffix_array[concat_ranges(range_starts, counts)], np.repeat(
            self._ids, counts
        )

    def _relax(
        self, starts: np.ndarray, ids: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the last piece id in the encoding of its segment prefix."""
        positions = np.arange(len(is_boundary))
        segment_offsets = positions - np.maximum.accumulate(
            np.where(is_boundary, positions, 0)
        )
        end_offsets = segment_offsets[starts] + self._sizes[ids]
        order = np.argsort(
            end_offsets.astype(np.min_scalar_type(end_offsets.max(initial=0))),
            kind="stable",
        )
        starts, ids = starts[order], ids[order]
        ends = starts + self._sizes[ids]
        is_segment_start = is_boundary[starts]
        sentinel_id = self._byte_ids[0]
        last_ids = np.full(len(is_boundary), sentinel_id)
        run_starts = np.flatnonzero(is_run_start(end_offsets[order])).tolist()
        for run in map(slice, run_starts, [*run_starts[1:], None]):
            previous_ids = np.where(
                is_segment_start[run], sentinel_id, last_ids[starts[run]]
            )
            is_valid = self._rules.may_follow(previous_ids, ids[run])
            last_ids[ends[run][is_valid]] = ids[run][is_valid]
        return last_ids

    def _split(self, words: pa.Array) -> pa.ListArray:
        data, offsets = unpack_bytes(words)
        text = np.insert(data, offsets[1:], _SEPARATOR)
        starts, ids = self._edges(text)
        n_starting = np.bincount(starts, minlength=len(text) + 1)
        n_ending = np.bincount(starts + self._sizes[ids], minlength=len(text) + 1)
        n_covering = np.cumsum(n_starting - n_ending)
        # No edge crosses a boundary, so the segments between boundaries are encoded independently.
        is_boundary = n_covering == n_starting
        last_ids = self._relax(starts, ids, is_boundary)

        output_ids = np.where(
            (n_covering[:-1] == 0) & (text != _SEPARATOR), self._byte_ids[text], -1
        )
        positions = np.flatnonzero(is_boundary & (n_ending > 0))
        while len(positions):
            piece_ids = last_ids[positions]
            positions = positions - self._sizes[piece_ids]
            output_ids[positions] = piece_ids
            positions = positions[~is_boundary[positions]]
        word_offsets = offsets_from_sizes(output_ids >= 0)[
            offsets + np.arange(len(offsets))
        ]
        return pack_lists(output_ids[output_ids >= 0], word_offsets)

    def split(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids for each word."""
        return pa.concat_arrays(
            [self._split(words[span]) for span in text_slices(words, INDEX_BYTES)]
        )
