"""Compute shingle sets, MinHash samples, and the LSH bands and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd
sketches", 2014) flips one bit for each sample. Samples that two sets share cancel in the XOR of
their sketches, so its population count measures only the samples that differ. Precision increases
with similarity: a 128-byte sketch is nearly as accurate as the 4 KB of samples it summarizes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linernotes.llm.ragged import offsets_from_sizes, is_run_start, pack_lists
from linernotes.llm.tasks import make_struct_array
from linernotes.llm.words import GOLDEN_RATIO_64, Words, mix64

N_SAMPLES = 512
SKETCH_BITS = 1024

# For a pair exactly at the threshold: the probability that no band collides, and the sketch error,
# in standard deviations, needed to wrongly filter it out.
BAND_MISS_PROBABILITY = 1e-6
SKETCH_MARGIN = 6

_EMPTY_BIN = np.iinfo(np.uint64).max
_HASHES_TO_FILL_BINS = math.ceil(N_SAMPLES * (math.log(N_SAMPLES) + 1))
_ROUND_BITS = 16


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters and the maximum sketch Hamming distance for a similarity threshold."""

    bands: int
    rows: int
    max_differing_bits: int

    @classmethod
    def for_threshold(cls, threshold: float) -> "Banding":
        """Choose the most rows per band that satisfy ``BAND_MISS_PROBABILITY`` at the threshold."""
        if not 0.5 <= threshold < 1:
            raise ValueError(
                "Odd sketches need a threshold of at least 0.5 and below 1."
            )

        def bands_needed(rows: int) -> int:
            return math.ceil(
                math.log(BAND_MISS_PROBABILITY) / math.log1p(-(threshold**rows))
            )

        rows = max(
            rows
            for rows in range(1, N_SAMPLES)
            if rows * bands_needed(rows) <= N_SAMPLES
        )
        # Each differing sample flips one bit in each of the two sketches.
        expected_flips = 2 * N_SAMPLES * (1 - threshold)
        load = 4 * expected_flips / SKETCH_BITS
        variance = 2 * expected_flips * threshold + SKETCH_BITS / 4 * (
            math.expm1(load) - load
        )
        max_flips = expected_flips + SKETCH_MARGIN * (math.sqrt(variance) + 1)
        max_distance = -SKETCH_BITS / 2 * math.expm1(-2 * max_flips / SKETCH_BITS)
        return cls(bands_needed(rows), rows, math.ceil(max_distance))


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text.

    A non-blank text with fewer than ``width`` words is treated as a single shingle.
    """
    words = Words.from_texts(pc.ascii_lower(texts))
    hashes = words.windows(width).hashes
    offsets = offsets_from_sizes(np.maximum(words.counts - width + 1, 0))
    for text_index, (start, stop) in enumerate(pairwise(offsets.tolist())):
        if start < stop:
            sorted_hashes = np.sort(hashes[start:stop])
            yield sorted_hashes[is_run_start(sorted_hashes)]
        else:
            normalized = b" ".join(texts[text_index].as_py().encode().lower().split())
            yield np.array(
                [xxhash.xxh3_64_intdigest(normalized)] if normalized else [], np.uint64
            )


def shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    """Serialize the output of :func:`iter_shingle_sets` as a binary column."""
    return pa.array(
        [shingles.tobytes() for shingles in iter_shingle_sets(texts, width)],
        pa.binary(),
    )


def compute_minhash_samples(shingles: np.ndarray) -> np.ndarray:
    """Compute one MinHash sample per bin.

    Two sets match in a bin with probability equal to their Jaccard similarity. All shingles are
    hashed into the bins in rounds until no bin is empty, with earlier rounds taking precedence
    (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017). A long text therefore needs
    one hash per shingle instead of one per shingle and sample.
    """
    samples = np.full(N_SAMPLES, _EMPTY_BIN)
    rounds = np.arange(
        math.ceil(_HASHES_TO_FILL_BINS / len(shingles)), dtype=np.uint64
    )[:, None]
    while samples.max() == _EMPTY_BIN:
        hashes = mix64(shingles + rounds * GOLDEN_RATIO_64)
        values = rounds << (64 - _ROUND_BITS) | hashes >> _ROUND_BITS
        np.minimum.at(
            samples, hashes.view(np.int64).ravel() & (N_SAMPLES - 1), values.ravel()
        )
        rounds += len(rounds)
    return mix64(samples)


def compute_odd_sketch(samples: np.ndarray) -> bytes:
    """Return a bit array in which each bit is the parity of the number of samples mapped to it."""
    counts = np.bincount(
        samples.view(np.int64) & (SKETCH_BITS - 1), minlength=SKETCH_BITS
    )
    return np.packbits(counts & 1).tobytes()


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each row of ``others``."""
    return np.bitwise_count(others ^ sketch).sum(axis=1)


SIGNATURE_SCHEMA = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
)


def signatures(texts: pa.Array, width: int, banding: Banding) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit shingle set digest, band keys and odd sketch.

    An empty shingle set has a null digest, a null sketch and no bands.
    """
    sizes = []
    digests = []
    sketches = []
    bands = [np.zeros(0, np.uint64)]
    for shingles in iter_shingle_sets(texts, width):
        sizes.append(len(shingles))
        digests.append(None)
        sketches.append(None)
        if len(shingles):
            samples = compute_minhash_samples(shingles)
            digests[-1], sketches[-1] = xxhash.xxh3_128_digest(
                shingles
            ), compute_odd_sketch(samples)
            bands.append(
                samples[: banding.bands * banding.rows].reshape(-1, banding.rows).sum(1)
            )
    n_shingles = np.array(sizes, np.int64)
    band_offsets = offsets_from_sizes((n_shingles > 0) * banding.bands)
    return make_struct_array(
        n_shingles=n_shingles,
        digest=pa.array(digests, pa.binary()),
        bands=pack_lists(np.concatenate(bands).view(np.int64), band_offsets),
        sketch=pa.array(sketches, pa.binary()),
    )
