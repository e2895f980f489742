"""Test substring deduplication against a brute-force index of all word windows."""

import random

import pytest

from linernotes.llm import passage_search, plain_sql, queries, substring_dedup
from linernotes.llm.substring_dedup import remove_repeated_passages
from tests.helpers import to_multiset, run_sql
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, width):
    def get_windows(doc_id, words):
        positions = range(len(words) - width + 1) if doc_id is not None else ()
        return [(pos, tuple(words[pos : pos + width])) for pos in positions]

    tokenized_rows = [(doc_id, split_words(text)) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, words in tokenized_rows:
        for _, window in get_windows(doc_id, words):
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, words in tokenized_rows:
        duplicate_starts = [
            pos
            for pos, window in get_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            pos + offset for pos in duplicate_starts for offset in range(width)
        }
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, " ".join(remaining_words), len(words), len(removed_positions)


def assert_matches_brute_force(spark, rows, width=13, **options):
    deduped_rows = remove_repeated_passages(
        documents(spark, rows), width, **options
    ).collect()
    actual = [
        (doc_id, " ".join(split_words(text)), *counts)
        for doc_id, text, *counts in deduped_rows
    ]
    assert to_multiset(actual) == to_multiset(brute_force_dedup(rows, width))


def test_repeated_passage_report_matches_sql_reference(spark, any_corpus):
    columns, expected = run_sql(any_corpus, plain_sql.REPEATED_PASSAGE_REPORT)
    report_df = queries.repeated_passage_report(spark, any_corpus)
    assert report_df.columns == columns
    assert to_multiset(report_df) == to_multiset(expected)


@pytest.mark.parametrize(
    ("width", "letters", "scans"), [(1, "abcdefgh", 1), (5, "abcé", 2), (13, "ab", 3)]
)
def test_dense_overlaps_with_null_and_duplicate_ids(spark, width, letters, scans):
    rng = random.Random(width)
    ids = [*range(-20, 40), None]
    rows = [
        (rng.choice(ids), " ".join(rng.choices(letters, k=n % 90))) for n in range(120)
    ]
    assert_matches_brute_force(spark, rows + rows[::7], width, scans=scans)


def test_result_is_unchanged_with_many_slices_shards_and_automata(spark, monkeypatch):
    monkeypatch.setattr(passage_search, "BUCKET_TEXT_BYTES", 2_000)
    monkeypatch.setattr(passage_search, "MAX_PASSAGE_WINDOWS", 16)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 3_000)
    monkeypatch.setattr(substring_dedup, "AUTOMATON_LETTERS", 500)
    boilerplate = generate_text("boilerplate", 60)
    texts = [
        f"{generate_text(n, 20)} {replace_random_words(boilerplate, n, n % 4)} {boilerplate[: 9 * n]}"
        for n in range(150)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts[::-1] + EDGE_CASE_TEXTS)))


def test_long_duplicate_passages_are_fully_removed(spark):
    long_text = generate_text("long", 120_000)
    assert_matches_brute_force(
        spark,
        [
            (2, replace_random_words(long_text, 1, 40)),
            (1, long_text),
            (3, "la " * 50_000),
        ],
    )


def test_preserves_whitespace_null_texts_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ta  b\nc\ty \n"),
        (3, "A b c, ba b c a b c"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_words")
    deduped_df = remove_repeated_passages(docs, width=3)
    assert deduped_df.columns == [*docs.columns, "n_removed"]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_removed", "phrases")
    ) == to_multiset(
        [
            (1, "a b c", 0, "my phrases"),
            (2, " x\n\ty \n", 3, "my phrases"),
            (3, "A b c, ba b c", 3, "my phrases"),
            (4, None, 0, "my phrases"),
        ]
    )


def test_fingerprint_collision_does_not_remove_text(spark, monkeypatch):
    schema = "doc_id bigint, source_id bigint, first_word int, n_words int"
    false_positive_df = spark.createDataFrame([(2, 1, 0, 3)], schema)
    monkeypatch.setattr(
        substring_dedup, "recurring_passages", lambda *_: false_positive_df
    )
    assert_matches_brute_force(spark, [(1, "a b c"), (2, "a b d")], width=3)
