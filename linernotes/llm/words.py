"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linernotes.llm.ragged import (
    offsets_from_sizes,
    concat_ranges,
    row_indices,
    row_sums,
)

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Shingles:
    """Word n-grams, each with its hash, text index and starting word offset in the batch."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.Array) -> "Words":
        """Encode one list of words per text, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        bounds = offsets_from_sizes(is_nonempty)[
            offsets_from_sizes(pc.list_value_length(word_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], bounds)

    @classmethod
    def from_texts(cls, texts: pa.Array) -> "Words":
        """Split each text into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def total(self, vocabulary_values: pa.Array) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return row_sums(vocabulary_values.to_numpy()[self.codes], self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocabulary = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self.codes]

    def windows(self, width: int) -> Shingles:
        """Return every shingle of ``width`` words that does not cross a text boundary."""
        hashes = self.hashes()
        rolling_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            rolling_hashes *= GOLDEN_RATIO_64
            rolling_hashes += hashes[offset : offset + len(rolling_hashes)]
        shingle_counts = np.maximum(self.counts - width + 1, 0)
        starts = concat_ranges(self.bounds[:-1], shingle_counts)
        return Shingles(
            mix64(rolling_hashes[starts]), row_indices(shingle_counts), starts
        )
