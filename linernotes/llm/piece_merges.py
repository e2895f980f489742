"""Check which pairs of BPE vocabulary pieces can be adjacent in a valid encoding.

BPE greedily merges the highest-scoring adjacent pair until no merge applies. The result generally
differs from the path with the highest total score, so a lattice search needs a different criterion.
A piece sequence is the BPE encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023). This holds unless a merge across their boundary preempts the merges that build them.
"""

import numpy as np

from linernotes.llm.words import GOLDEN_RATIO_64

# Log2 of the number of cached adjacency results, at 8 bytes per entry.
_CACHE_BITS = 21


def _trace_merges(
    piece: str, ids: dict[str, int], scores: list[float]
) -> list[tuple] | None:
    """Return (first part id, last part id, next merge score) for each step of encoding a piece.

    Return None if the merges do not produce the piece itself, so no encoding can contain it.
    """
    parts, history = list(piece), []
    while True:
        merges = [
            (scores[ids[left + right]], -pos)
            for pos, (left, right) in enumerate(zip(parts, parts[1:]))
            if left + right in ids
        ]
        score, neg_pos = max(merges, default=(-np.inf, None))
        history.append((ids[parts[0]], ids[parts[-1]], score))
        if not merges:
            return history if len(parts) == 1 else None
        parts[-neg_pos : 2 - neg_pos] = ["".join(parts[-neg_pos : 2 - neg_pos])]


class MergeRules:
    """Adjacency rules for the pieces of a BPE vocabulary.

    ``ids`` maps the text of each regular piece to its id; ``scores`` has one entry per id. Other
    ids, such as single-byte tokens, never merge and can be adjacent to any piece.
    """

    def __init__(self, ids: dict[str, int], scores: list[float]):
        self._n_ids = len(scores)
        histories = {piece: _trace_merges(piece, ids, scores) for piece in ids}
        self.reachable = {
            piece: ids[piece] for piece, history in histories.items() if history
        }
        shape = (self._n_ids, max(map(len, ids)))
        self._first, self._last = np.zeros((2, *shape), np.int32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        for piece, piece_id in self.reachable.items():
            first, last, next_score = zip(*histories[piece])
            self._first[piece_id, : len(piece)], self._last[piece_id, : len(piece)] = (
                first,
                last,
            )
            self._next_score[piece_id, : len(piece)] = next_score
        merges = sorted(
            (
                ids[piece[:split_pos]] * self._n_ids + ids[piece[split_pos:]],
                scores[piece_id],
            )
            for piece, piece_id in ids.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in ids and piece[split_pos:] in ids
        )
        pair_keys, merge_scores = zip(*merges, (self._n_ids**2, -np.inf))
        self._pairs = np.array(pair_keys)
        self._merge_scores = np.array(merge_scores, np.float32)
        self._memo = np.full(2**_CACHE_BITS, -1)

    def _merge_score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) * self._n_ids + right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merge_scores[indices], -np.inf
        )

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs with no merge across their boundary.

        Replays the merges of both pieces in BPE order, breaking ties by leftmost position.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pending):
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            cross_score = self._merge_score(
                self._last[left, left_step], self._first[right, right_step]
            )
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            is_valid[pending[crosses_boundary]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            is_active = ~crosses_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            state = (pending, left, right, left_step, right_step)
            pending, left, right, left_step, right_step = (
                column[is_active] for column in state
            )
        return is_valid

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` piece can directly follow its ``left`` piece."""
        pair_keys = left.astype(np.int64) * self._n_ids + right
        slots = (
            pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _CACHE_BITS)
        ).view(np.int64)
        entries = self._memo[slots]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = unique_keys << 1 | self._stay_apart(
                *np.divmod(unique_keys, self._n_ids)
            )
            entries[cache_misses] = self._memo[slots[cache_misses]] = new_entries[
                inverse
            ]
        return (entries & 1).astype(bool)
