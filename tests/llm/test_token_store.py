"""Test that token ids round-trip through the token store, including reads without Spark."""

import hashlib
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linernotes.errors import TableExistsError, TableNotFoundError
from linernotes.llm import queries
from linernotes.llm.token_store import read_token_store, write_token_store
from linernotes.llm.tokenizing import TextEncoder, WordCache, tokenizer_path
from linernotes.llm.words import Words
from linernotes.session import temporary_settings
from tests.helpers import CLUSTER_LIKE_CONF, to_multiset
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
    split_words,
)

SHORT_TEXTS = [
    f"Dear reader, thank you for your letter. {generate_text(n, 12)}"
    for n in range(1_500)
]


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))


@pytest.fixture
def store(spark, tmp_path, tokenizer_file):
    path = tmp_path / "a store"
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        write_token_store(
            documents(spark, enumerate(SHORT_TEXTS)), str(path), tokenizer_file, 2
        )
    return path


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \n\x0b\x1c\x85\u0301'sΣİ1.a"), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    actual = encoder.encode(pa.array(texts, pa.string()), end_id=9).to_pylist()
    assert actual == [[*ids_of(text), 9] for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    actual = (
        TextEncoder(tokenizer.to_str())
        .encode(pa.array(EDGE_CASE_TEXTS[1:]), end_id=9)
        .to_pylist()
    )
    assert actual == [[*tokenizer.encode(text).ids, 9] for text in EDGE_CASE_TEXTS[1:]]


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_as_bytes, max_bytes=500)
    for text in SHORT_TEXTS[:50]:
        (actual,) = cache.ids_of(Words.from_texts(pa.array([text]))).to_pylist()
        assert bytes(actual).decode() == "".join(split_words(text))


def test_query_reports_offsets_counts_and_checksums_in_document_order(
    spark, any_corpus, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(read_corpus_texts(any_corpus)):
        ids = np.array([*ids_of(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        assert to_multiset(queries.stored_tokens(spark, any_corpus)) == to_multiset(
            expected
        )


def test_stores_edge_case_rows_and_token_ids_above_uint16(
    spark, tmp_path, tokenizer_file, ids_of
):
    path = str(tmp_path / "store")
    rows = [(n % 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "shard", "chance")
    write_token_store(docs, path, tokenizer_file, end_id=70_000)
    stored_rows = read_token_store(spark, path).orderBy("start").collect()
    expected = ((doc_id, *ids_of(text), 70_000) for doc_id, text in rows)
    assert to_multiset((row.doc_id, *row.ids) for row in stored_rows) == to_multiset(
        expected
    )
    assert [row.doc_id for row in stored_rows] == [1] * 6 + [2] * 6 + [None] * 6
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]


def test_frames_decompress_independently_and_dictionary_reduces_size(store, ids_of):
    dictionary = pq.read_table(store / "dictionary")["dictionary"][0].as_py()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    index = pq.read_table(store / "index").to_pylist()
    size_without_dictionary = 0
    for entry in index:
        frame = (store / "frames" / entry["file"]).read_bytes()[entry["offset"] :][
            : entry["size"]
        ]
        raw = decompressor.decompress(frame)
        assert np.frombuffer(raw, "<u2").tolist() == [
            *ids_of(SHORT_TEXTS[entry["doc_id"]]),
            2,
        ]
        assert entry["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
        size_without_dictionary += len(
            zstandard.ZstdCompressor(write_checksum=True).compress(raw)
        )
    assert len({entry["file"] for entry in index}) > 1
    assert sum(entry["size"] for entry in index) < 0.85 * size_without_dictionary


def test_reads_only_documents_matching_predicate(spark, store, ids_of):
    selected_rows = read_token_store(
        spark, str(store), F.col("doc_id").isin(3, 4, 9, 1_400)
    ).collect()
    assert {row.doc_id: row.ids[:-1] for row in selected_rows} == {
        doc_id: ids_of(SHORT_TEXTS[doc_id]) for doc_id in (3, 4, 9, 1_400)
    }


def test_raises_on_overwrite_missing_store_or_dictionary_mismatch(
    spark, store, tokenizer_file
):
    with pytest.raises(TableExistsError):
        write_token_store(documents(spark, []), str(store), tokenizer_file, 2)
    with pytest.raises(TableNotFoundError):
        read_token_store(spark, str(store.parent))
    wrong_dictionary_df = spark.createDataFrame(
        [(bytes(99), 2)], "dictionary binary, id_bytes bigint"
    )
    wrong_dictionary_df.write.mode("overwrite").parquet(str(store / "dictionary"))
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(store)).collect()
