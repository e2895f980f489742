"""Test quality metrics against a Python reference and filtering against held-out labels."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linernotes.llm import queries
from linernotes.llm.quality import (
    NgramSpace,
    drop_low_quality_documents,
    fit_quality_model,
    evaluate_quality,
)
from linernotes.llm.tables import approved_ids, read_table
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus_texts,
    table,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    starts = [pos for pos, ngram in enumerate(ngrams) if counts[ngram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def assert_metrics_match_reference(spark, data_dir):
    report = queries.quality_report(spark, data_dir).collect()
    expected = (
        (doc_id, *compute_expected_metrics(text))
        for doc_id, text in read_corpus_texts(data_dir)
    )
    assert to_multiset(row[:7] for row in report) == to_multiset(expected)
    assert not any(row.kept and row.base_failed for row in report)


def test_quality_report_matches_python_reference(spark, any_corpus):
    assert_metrics_match_reference(spark, any_corpus)


def test_repetition_is_measured_per_document(spark, tmp_path):
    rng = random.Random(2)
    fragments = ["a ", "a ", "é# ", "\n", " \n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=n % 120)) for n in range(300)]
    assert_metrics_match_reference(
        spark, write_corpus(tmp_path, documents=enumerate(texts * 2))
    )


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    texts = [generate_text(n, 30) + "!! " * 10 * (n % 2) for n in range(20)] + [
        "",
        "ab",
        "abc",
    ]
    docs = documents(spark, enumerate(texts))
    ngram_space = NgramSpace(bits=8)
    model = fit_quality_model(docs, docs.filter("doc_id % 4 = 0"), space=ngram_space)

    def hash_trigrams(text):
        data = text.encode()
        trigrams = pa.array(
            [data[n : n + 3] for n in range(len(data) - 2)], pa.binary()
        )
        return ngram_space.buckets(trigrams)[0].tolist()

    raw_counts = Counter(bucket for text in texts for bucket in hash_trigrams(text))
    trusted_counts = Counter(
        bucket for text in texts[::4] for bucket in hash_trigrams(text)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in evaluate_quality(docs, model).collect():
        ratios = [
            (trusted_counts[b] + 5) / (raw_counts[b] * scale + 5)
            for b in hash_trigrams(row.text)
        ]
        expected_score = sum(math.log(0.95 * ratio + 0.05) for ratio in ratios) / max(
            len(ratios), 1
        )
        assert row.score == pytest.approx(expected_score, abs=1e-5)


def test_model_separates_held_out_documents_by_quality(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = fit_quality_model(
        docs, approved_ids(spark, sample_dir).filter("doc_id % 2 = 0")
    )
    held_out_df = read_table(spark, sample_dir, "labels").filter(
        "doc_id % 2 = 1 OR quality = 0"
    )
    scored_df = (
        evaluate_quality(docs, model)
        .filter("NOT base_failed")
        .join(held_out_df, "doc_id")
    )
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_empty_trusted_set_uses_base_rules_and_min_score_is_inclusive(spark):
    docs = documents(spark, [(1, generate_text(1, 20)), (2, generate_text(2, 19))])
    model = fit_quality_model(docs, documents(spark, [(None, ""), (404, "")]))
    scored_df = evaluate_quality(docs, model, min_score=0.0)
    assert to_multiset(scored_df.select("doc_id", "score", "kept")) == to_multiset(
        [(1, 0.0, True), (2, 0.0, False)]
    )


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    high_quality_rows = [
        (doc_id, generate_text(doc_id, 300)) for doc_id in (None, 1, 1, 2, 3, 4)
    ]
    rows = high_quality_rows + list(enumerate(EDGE_CASE_TEXTS))
    docs = with_conflicting_columns(documents(spark, rows), "kept", "score", "trusted")
    filtered_df = drop_low_quality_documents(
        docs, fit_quality_model(docs, docs, max_trusted=3)
    )
    assert filtered_df.schema == docs.schema
    assert to_multiset(filtered_df.select("doc_id", "text", "kept")) == to_multiset(
        (*row, "my kept") for row in high_quality_rows
    )
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_keeps_language_without_trusted_documents(spark):
    to_greek = str.maketrans("kalomirtesunhf", "καλομιρτεσυνηφ")
    rows = [(n, generate_text(n, 300), "xx") for n in range(30)]
    rows += [
        (n, generate_text(n, 300).translate(to_greek), "yy") for n in range(30, 60)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    model = fit_quality_model(docs, docs.filter("doc_id < 15"))
    assert drop_low_quality_documents(docs, model).count() == 60


@pytest.mark.parametrize(
    "unknown, n_trusted", [(None, 0), (" ", 0), ("und", 0), (None, 1)]
)
def test_drops_low_quality_documents_with_unknown_language(spark, unknown, n_trusted):
    # Generate synthetic low-quality text by replacing letters with symbols.
    to_symbols = str.maketrans("kalomirtesunhf", "#*$%&|<>@^~+=!")
    rows = [(n, generate_text(n, 300), "xx") for n in range(60)] + [
        (60, generate_text(60, 20), unknown)
    ]
    rows += [
        (n, generate_text(n, 300).translate(to_symbols), unknown) for n in range(61, 80)
    ]
    docs = table(spark, rows, "doc_id bigint, text string, lang string")
    model = fit_quality_model(docs, docs.filter(F.col("doc_id") < 60 + n_trusted))
    assert to_multiset(
        drop_low_quality_documents(docs, model).select("doc_id")
    ) == to_multiset((n,) for n in range(61))
