"""Test encoding and decoding against the SentencePiece library."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from linernotes.llm import queries
from linernotes.llm.sentence_pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from linernotes.llm.tokenizing import PIECE_MODEL, tokenizer_path
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_corpus_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return PieceEncoder(Path(model_file).read_bytes())


def assert_encoding_matches_library(encoder, library, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [library.encode(text) for text in texts]


def test_query_matches_library_ids_and_round_trips(spark, any_corpus, library):
    result_df = queries.sentence_piece_ids(spark, any_corpus)
    assert "Exchange" not in get_executed_plan(result_df)
    assert to_multiset(
        (row.doc_id, row.round_trip, *row.ids) for row in result_df.collect()
    ) == to_multiset(
        (doc_id, True, *library.encode(text or ""))
        for doc_id, text in read_corpus_texts(any_corpus)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("  ▁\n\tthein.=-*é"), min_size=1))
def test_encoding_matches_library_for_arbitrary_text(encoder, library, texts):
    assert_encoding_matches_library(encoder, library, texts)


def test_encoding_matches_library_for_concatenated_pieces(encoder, library):
    rng = random.Random(1)
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    concatenated = [
        "".join(rng.choices(pieces[: 600 << n % 7], k=8)) for n in range(8_000)
    ]
    assert_encoding_matches_library(encoder, library, pieces + concatenated)


def test_repeated_characters_use_leftmost_tie_break(encoder, library):
    runs = [
        f"{char * n}{suffix}"
        for char in " a-=.*"
        for n in range(70)
        for suffix in ("", "the")
    ]
    assert_encoding_matches_library(
        encoder, library, [*runs, "ab" * 20_000, " " * 20_000]
    )


def test_decoding_matches_library_for_arbitrary_ids(library, model_file):
    rng = random.Random(2)
    decoder = PieceDecoder(Path(model_file).read_bytes())
    id_pool = [
        *range(270),
        *[0, 1, 2, library.piece_to_id("▁")] * 20,
        *range(270, len(library), 200),
    ]
    id_lists = [rng.choices(id_pool, k=n % 9) for n in range(5_000)]
    actual = decoder.decode(pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert actual == [library.decode(ids) if ids else "" for ids in id_lists]
    invalid_id_lists = pa.array(
        [None, [None], [-1], [len(library)]], pa.list_(pa.int32())
    )
    assert decoder.decode(invalid_id_lists).to_pylist() == [
        "",
        *[library.decode([library.unk_id()])] * 3,
    ]


def test_round_trip_preserves_rows_and_other_columns(spark, model_file):
    rows = [(n % 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    docs = with_conflicting_columns(documents(spark, rows), "ids")
    decoded_df = decode_pieces(encode_pieces(docs, model_file), model_file)
    assert to_multiset(decoded_df.drop("ids")) == to_multiset(
        docs.fillna("", ["text"]).drop("ids")
    )
