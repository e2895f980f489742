"""Compare shingle sets within a size-bounded tile: prefilter by odd sketch, then verify exactly."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linernotes.llm.links import build_spanning_edges
from linernotes.llm.odd_sketches import hamming_distances
from linernotes.llm.ragged import (
    offsets_from_sizes,
    is_run_start,
    concat_ranges,
    row_sums,
    unpack_bytes,
)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches that are sorted by ``tile`` into one batch per tile."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(is_run_start(batch["tile"].to_numpy())).tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            if buffer and buffer[0]["tile"][0] != batch["tile"][start]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.concat_batches(buffer)


class _Tile:
    """The members of a tile. Members known to be connected have the same value in ``roots``."""

    def __init__(self, rows: pa.RecordBatch, rule: "LinkRule"):
        self.rule = rule
        self.sizes = rows["n_shingles"].to_numpy()
        self.sketches = (
            unpack_bytes(rows["sketch"])[0].view(np.uint64).reshape(len(rows), -1)
        )
        components = rows["component"].to_numpy()
        _, first_indices, inverse = np.unique(
            components, return_index=True, return_inverse=True
        )
        self.roots = first_indices[inverse]

    def candidates(self, member: int) -> np.ndarray:
        """Return later members of other components that pass the size and sketch filters.

        Results are sorted by ascending Hamming distance.
        """
        others = member + np.flatnonzero(self.roots[member:] != self.roots[member])
        size = self.sizes[member]
        other_sizes = self.sizes[others]
        others = others[
            self.rule.reached(
                np.minimum(size, other_sizes), np.maximum(size, other_sizes)
            )
        ]
        distances = hamming_distances(self.sketches[member], self.sketches[others])
        is_close = distances <= self.rule.max_differing_bits
        return others[is_close][np.argsort(distances[is_close])]


class _ShingleSets:
    """A tile's full shingle sets, dictionary-encoded so intersections are boolean mask lookups."""

    def __init__(self, shingles: pa.Array, sizes: np.ndarray):
        encoded = pa.array(
            unpack_bytes(shingles)[0].view(np.uint64)
        ).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = sizes
        self._bounds = offsets_from_sizes(sizes)

    def overlaps(self, member: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size between ``member`` and each of ``others``."""
        member_codes = self._codes[self._bounds[member] : self._bounds[member + 1]]
        self._marks[member_codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._bounds[others], self._sizes[others])]
        ]
        self._marks[member_codes] = False
        return row_sums(is_shared, offsets_from_sizes(self._sizes[others]))


@dataclass(frozen=True)
class LinkRule:
    """Similarity criteria for linking two sets. Input batches must be sorted by ``tile``."""

    threshold: Fraction
    max_differing_bits: int

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check ``numerator / denominator >= threshold`` using exact integer arithmetic."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def shortlist(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield members with a candidate in their tile. Only these need full shingle sets."""
        for rows in _rebatch_by_tile(batches):
            tile = _Tile(rows, self)
            has_candidate = np.zeros(len(rows), bool)
            for member in range(len(rows) - 1):
                if len(candidates := tile.candidates(member)):
                    has_candidate[member] = has_candidate[candidates] = True
            if has_candidate.any():
                yield rows.filter(has_candidate)

    def confirm(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidates by exact Jaccard similarity and yield each tile's spanning edges."""
        for rows in _rebatch_by_tile(batches):
            tile = _Tile(rows, self)
            shingle_sets = _ShingleSets(rows["shingles"], tile.sizes)
            roots = tile.roots
            for member in range(len(rows) - 1):
                pending, chunk_size = tile.candidates(member), 8
                # Check the nearest candidates first: one match skips the rest of its component.
                while len(pending):
                    chunk = pending[:chunk_size]
                    pending = pending[chunk_size:]
                    chunk_size = 8 * chunk_size
                    intersection = shingle_sets.overlaps(member, chunk)
                    union = tile.sizes[member] + tile.sizes[chunk] - intersection
                    roots[
                        np.isin(roots, roots[chunk[self.reached(intersection, union)]])
                    ] = roots[member]
                    pending = pending[roots[pending] != roots[member]]
            yield from build_spanning_edges(rows["node"].to_numpy(), roots).to_batches()
