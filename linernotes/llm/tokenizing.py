"""Tokenize text with a ``tokenizers`` file, encoding each distinct word only once per worker."""

import os
import zlib
from array import array
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linernotes.errors import CatalogError
from linernotes.llm.ragged import (
    offsets_from_sizes,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from linernotes.llm.tasks import once_per_worker
from linernotes.llm.words import Words

# Vocabulary files used by the built-in queries and stages.
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Each cached word takes about 40 bytes for its text and token ids.
CACHE_BYTES = 64 * 2**20

# Larger than the default slice size because each slice requires a full scan of the cache.
ENCODING_SLICE_BYTES = 4 * 2**20

_WORDS_PER_CALL = 256

# Used to detect tokenizers that preserve or look across whitespace, which encode these texts
# differently as a whole than word by word.
_SPACING_PROBES = (
    " Two  words\tand\n\nmore ",
    "it 's 1 2 . , é \u0301x\r\n\x0b\x0cend",
)


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise CatalogError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(folder, file_name)


def id_checksums(id_lists: pa.Array) -> np.ndarray:
    """Compute the CRC-32 of each list of token ids, serialized as little-endian uint32."""
    ids, offsets = unpack_lists(id_lists)
    ids = ids.astype("<u4")
    return np.array(
        [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets.tolist())], np.int64
    )


class _RaggedBuffer:
    """Ragged array with in-place appends, avoiding the full copy an Arrow array would need."""

    def __init__(self, dtype: type):
        self._dtype = np.dtype(dtype)
        self._values = bytearray()
        self._bounds = array("i", [0])

    def __len__(self) -> int:
        return len(self._bounds) - 1

    @property
    def nbytes(self) -> int:
        return len(self._values) + self._bounds.itemsize * len(self)

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self._values += values.astype(self._dtype).tobytes()
        self._bounds.frombytes(
            (self._bounds[-1] + offsets[1:]).astype(np.int32).tobytes()
        )

    def truncate(self, n_rows: int) -> None:
        del self._bounds[n_rows + 1 :]
        del self._values[self._bounds[-1] * self._dtype.itemsize :]

    def view(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zero-copy views of the values and offsets. Resizing fails while they are held."""
        return np.frombuffer(self._values, self._dtype), np.frombuffer(
            self._bounds, np.int32
        )


class WordCache:
    """Caches token ids by word. ``encode`` returns a list of ids for each uncached word."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], max_bytes: int = CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = _RaggedBuffer(np.uint8)
        self._ids = _RaggedBuffer(np.int32)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any that are missing."""
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half, since frequent words tend to be cached first.
            for buffer in (self._words, self._ids):
                buffer.truncate(len(buffer) // 2)
        hits = pc.index_in(pack_bytes(*self._words.view()), value_set=distinct_words)
        indices = np.full(len(distinct_words), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        if len(misses):
            indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids.extend(*unpack_lists(self._encode(new_words.cast(pa.string()))))
            self._words.extend(*unpack_bytes(new_words))
        return indices

    def ids_of(self, words: Words) -> pa.ListArray:
        """Return the concatenated token ids of the words in each text."""
        indices = self._entries(words.vocabulary.cast(pa.binary()))
        ids, offsets = unpack_lists(
            pack_lists(*self._ids.view()).take(indices).take(words.codes)
        )
        return pack_lists(ids, offsets[words.bounds])


class TextEncoder:
    """Encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer discards whitespace, texts are encoded word by word through a cache.
    Otherwise each text is passed to the tokenizer in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        can_encode_by_word = all(
            self._whole(probe)
            == [token for word in probe.split() for token in self._whole(word)]
            for probe in _SPACING_PROBES
        )
        self._cache = WordCache(self._encode_words) if can_encode_by_word else None

    @property
    def vocabulary_size(self) -> int:
        """The number of tokens in the vocabulary, including special tokens."""
        return self._tokenizer.get_vocab_size()

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        texts = words.to_numpy(zero_copy_only=False).tolist()
        ids, sizes = [], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, np.int32))
            sizes.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        return pack_lists(
            np.concatenate(ids), offsets_from_sizes(np.concatenate(sizes))
        )

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids for each text, with ``end_id`` appended."""
        if self._cache:
            id_lists = self._cache.ids_of(Words.from_texts(texts))
        else:
            id_lists = pa.array(
                map(self._whole, texts.to_pylist()), pa.list_(pa.int32())
            )
        ids, offsets = unpack_lists(id_lists)
        return pack_lists(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )


def shared_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], TextEncoder]:
    """Return a getter for the per-worker encoder. The file is read on the driver and broadcast."""
    return once_per_worker(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )
