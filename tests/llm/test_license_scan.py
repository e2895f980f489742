"""Tests for the license scan's filtered join against brute-force block-to-template matching."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from linernotes.llm import queries
from linernotes.llm.license_notices import BASE_PHRASES, TEMPLATES
from linernotes.llm.license_scan import scan_licenses
from tests.helpers import to_multiset, get_executed_plan
from tests.llm.made_up_corpus import (
    ascii_lower,
    documents,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
    write_corpus,
)


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_all_matches(text, templates=TEMPLATES, threshold="0.8"):
    words = tokenize(text)
    stride = max(len(tokenize(notice)) for _, notice in templates)
    template_bigrams = [
        (label, set(pairwise(tokenize(notice)))) for label, notice in templates
    ]
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        for template_idx, (label, bigrams) in enumerate(template_bigrams):
            if len(block_bigrams & bigrams) >= Fraction(threshold) * len(bigrams):
                yield start, template_idx, label, len(block_bigrams & bigrams) / len(
                    bigrams
                )


def expected_report_row(text):
    words = tokenize(text)
    template_matches = list(find_all_matches(text))
    phrases = [(label, phrase.split()) for label, phrase in BASE_PHRASES]
    phrase_matches = [
        (pos, label)
        for label, phrase in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    positions = [pos for pos, _ in phrase_matches]
    labels = {label for _, label in phrase_matches}
    return (
        len(words),
        len(positions),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(sorted(labels)),
        ",".join(sorted(labels | {match[2] for match in template_matches})),
        max((match[3] for match in template_matches), default=0.0),
        len(template_matches),
    )


def assert_report_matches_reference(spark, data_dir):
    expected = (
        (doc_id, *expected_report_row(text))
        for doc_id, text in read_corpus_texts(data_dir)
    )
    assert to_multiset(queries.license_report(spark, data_dir)) == to_multiset(expected)


def test_report_matches_brute_force(spark, any_corpus):
    assert_report_matches_reference(spark, any_corpus)


def test_phrases_match_whole_words_with_ascii_only_lowercasing(spark, tmp_path):
    texts = [
        "CC-BY cc cc_by, MIT\nLicense",
        "submit license",
        "mit licensed",
        "MİT license",
        "cc",
    ]
    texts += [
        "émit license",
        "mit\u00a0license",
        "GNU General Public",
        "GNU general—public",
    ]
    texts += [
        f"{generate_text(n, 7 * n)} {text} {generate_text(n, 9)}"
        for n, (_, text) in enumerate(TEMPLATES)
    ]
    assert_report_matches_reference(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "1"])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(threshold)

    def generate_skewed_text(n_words):
        return " ".join(rng.choices("abcdefg", [9, 6, 4, 3, 2, 1, 1], k=n_words))

    templates = [(f"label{n % 7}", generate_skewed_text(4 + n)) for n in range(14)]
    rows = [(n, generate_skewed_text(n)) for n in range(120)]
    scanned_df = scan_licenses(
        documents(spark, rows), float(threshold), templates, phrases=()
    )
    expected = [
        (n, *match)
        for n, text in rows
        for match in find_all_matches(text, templates, threshold)
    ]
    assert expected and to_multiset(
        scanned_df.selectExpr("doc_id", "inline(matches)")
    ) == to_multiset(expected)


def test_detects_rewrapped_and_edited_notice_in_every_matching_row(spark):
    notice = (
        dict(TEMPLATES)["bsd"].replace("permitted", "allowed").replace(" ", "\n * ")
    )
    rows = [
        (doc_id, f"{generate_text(1, 5_000)}\n{notice}") for doc_id in (1, 1, None)
    ] + [(1, None)]
    scanned_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "labels", "token")
    )
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(scanned_df))
    actual = to_multiset((row.doc_id, *row.labels) for row in scanned_df.collect())
    assert actual == to_multiset([(1, "bsd"), (1, "bsd"), (None, "bsd"), (1,)])


@pytest.mark.parametrize(
    "options", [{"threshold": 0}, {"templates": []}, {"phrases": [("label", "word")]}]
)
def test_rejects_options_that_match_nothing_or_everything(spark, options):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), **options)
