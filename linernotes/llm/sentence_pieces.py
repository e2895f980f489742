"""Encode and decode text with a SentencePiece model, matching the library's token ids.

The library is only used to read the model file. :mod:`linernotes.llm.piece_lattice` does the
segmentation, once per distinct word on each worker. Only BPE models with byte fallback are
supported, and they must apply no normalisation other than adding a leading space.
"""

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from linernotes.llm.documents import sanitized_text, with_struct_fields
from linernotes.llm.piece_lattice import PieceLattice
from linernotes.llm.piece_merges import MergeRules
from linernotes.llm.ragged import (
    offsets_from_sizes,
    pack_bytes,
    unpack_bytes,
    unpack_lists,
)
from linernotes.llm.tasks import (
    SLICE_BYTES,
    once_per_worker,
    make_struct_array,
    slices_by_size,
    make_text_udf,
)
from linernotes.llm.tokenizing import ENCODING_SLICE_BYTES, WordCache
from linernotes.llm.words import Words

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# Used to detect unsupported models: any other model type or any normalisation changes the
# encoding of at least one of these texts.
_PROBE_TEXTS = [
    "  Ｗide ﬁle,\ttwo  spaces \n",
    "unbelievably thnotherwise internationalisation 2048 🦩",
]

# Prevents the bytes on either side of a control token from decoding as one character. The byte
# fallback piece for 0xFF is mapped to 0xFE instead, which is also invalid in UTF-8.
_SEPARATOR_BYTE = b"\xff"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), "\ufffd") | {
    0xDC00 + ord(_SEPARATOR_BYTE): ""
}


def _split_with_leading_spaces(texts: pa.Array) -> Words:
    """Split texts into words that keep their leading spaces. Pieces never span these words."""
    normalized = pc.replace_substring(texts, SPACE_MARK, " ")
    data, offsets = unpack_bytes(normalized)
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + offsets_from_sizes(non_empty)
    is_space = data == ord(" ")
    is_word_start = is_space & ~np.roll(is_space, 1)
    is_word_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_word_start)
    words = pack_bytes(data, np.append(starts, len(data))).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


class PieceEncoder:
    """SentencePiece encoder. Raises ``ValueError`` if it cannot reproduce the model's output."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
        vocab = {
            sp.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(len(sp))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if any(
            " " in piece.lstrip(" ") or not vocab.keys() >= set(piece)
            for piece in vocab
        ):
            raise ValueError(
                "The model has pieces that span words or cannot be merged together."
            )
        rules = MergeRules(
            vocab, [sp.get_score(piece_id) for piece_id in range(len(sp))]
        )
        byte_ids = [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._cache = WordCache(PieceLattice(rules, byte_ids).split)
        if self.encode(pa.array(_PROBE_TEXTS)).to_pylist() != [
            sp.encode(p) for p in _PROBE_TEXTS
        ]:
            raise ValueError(
                "The model must be BPE with byte fallback and without normalisation."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        return self._cache.ids_of(_split_with_leading_spaces(texts))


class PieceDecoder:
    """SentencePiece decoder that converts token ids back to text."""

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)

        def get_piece_bytes(piece_id: int) -> bytes:
            piece = sp.id_to_piece(piece_id)
            if sp.is_byte(piece_id):
                return bytes([min(int(piece[1:-1], 16), 0xFE)])
            if sp.is_control(piece_id) or sp.is_unknown(piece_id):
                return sp.decode([piece_id]).encode()
            return piece.replace(SPACE_MARK, " ").encode()

        piece_ids = range(len(sp))
        self._unknown = sp.unk_id()
        piece_bytes = [*map(get_piece_bytes, piece_ids), _SEPARATOR_BYTE]
        self._spellings = pa.array(piece_bytes, pa.binary())
        self._silent = np.array([not piece for piece in piece_bytes])
        self._continues = np.array(
            [b"\x80" <= piece < b"\xc0" for piece in piece_bytes]
        )
        self._spaced = np.append(
            [sp.id_to_piece(i)[0] == SPACE_MARK for i in piece_ids], False
        )

    def _decode(self, id_lists: pa.Array) -> list[str]:
        ids, offsets = unpack_lists(id_lists)
        separator_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < separator_id), ids, self._unknown).astype(
            np.int32
        )
        control_indices = np.flatnonzero(self._silent[ids[:-1]])
        ids[control_indices[self._continues[ids[control_indices + 1]]]] = separator_id
        data, byte_offsets = unpack_bytes(self._spellings.take(ids))
        starts = byte_offsets[offsets[:-1]]
        stops = byte_offsets[offsets[1:]]
        # Strip the leading space added during encoding from the first non-empty piece.
        non_empty = starts < stops
        starts[non_empty] += self._spaced[
            ids[np.searchsorted(byte_offsets, starts[non_empty], "right") - 1]
        ]
        return [
            _decode_utf8(data[start:stop].tobytes())
            for start, stop in zip(starts, stops)
        ]

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        slices = slices_by_size(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
        )
        return pa.concat_arrays(
            [pa.array(self._decode(id_lists[s]), pa.string()) for s in slices]
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _worker_model_getter(
    spark: SparkSession, model_cls: type, model_file: str
) -> Callable:
    return once_per_worker(spark, model_cls, Path(model_file).read_bytes())


def encode_pieces(
    docs: DataFrame, model_file: str, output_col: str = "ids"
) -> DataFrame:
    """Encode ``text`` into token ids in ``output_col``, replacing that column if it exists.

    Null or empty text produces no ids, and long text is not truncated. Merge ties are broken
    leftmost first. Each row's encoding depends only on its text, regardless of its id or any
    duplicates. Empty input produces empty output. Does not shuffle.
    """
    get_encoder = _worker_model_getter(docs.sparkSession, PieceEncoder, model_file)
    encode_udf = make_text_udf(
        lambda texts: get_encoder().encode(texts), "array<int>", ENCODING_SLICE_BYTES
    )
    return docs.withColumn(output_col, encode_udf(sanitized_text()))


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Decode ``ids_col`` into text in ``output_col``, replacing that column if it exists.

    This is the inverse of :func:`encode_pieces`, except that :data:`SPACE_MARK` decodes to a space.
    A null or empty list decodes to an empty string. Control ids produce no text, null and
    out-of-range ids decode as the model's unknown token, and each invalid UTF-8 byte becomes U+FFFD.
    """
    get_decoder = _worker_model_getter(df.sparkSession, PieceDecoder, model_file)

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return df.withColumn(output_col, decode(ids_col))


def round_trip_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode and decode ``text`` in one pass, adding ``ids`` and ``decoded`` columns."""
    get_encoder = _worker_model_getter(docs.sparkSession, PieceEncoder, model_file)
    get_decoder = _worker_model_getter(docs.sparkSession, PieceDecoder, model_file)

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = get_encoder().encode(texts)
        return make_struct_array(ids=ids, decoded=get_decoder().decode(ids))

    round_trip_udf = make_text_udf(round_trip, "ids array<int>, decoded string")
    return with_struct_fields(docs, round_trip_udf(sanitized_text()))
