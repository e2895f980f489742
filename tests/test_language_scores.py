"""Tests for language predictions against a reference naive Bayes model, using synthetic titles."""

import math
import random
from collections import Counter

import pytest

from linernotes.learning import language_scores, release_language
from linernotes.learning.release_language import SMOOTHING_NGRAMS, predict_languages
from tests.helpers import count_shuffled_or_stored_rows

RELEASE_SCHEMA = "rel_id bigint, rel_name string, language bigint"
# Each two-letter word produces exactly one character n-gram.
WORDS = [first + second for first in "bdfgkl" for second in "aeiou"]


def compute_expected_predictions(rows):
    training = [row[1:] for row in rows if row[0] % 5 and row[2] is not None]
    n_titles = Counter(language for _, language in training)
    counts = Counter(
        (word, language) for title, language in training for word in title.split()
    )
    word_totals, language_totals = (
        Counter(pair[n] for pair in counts.elements()) for n in (0, 1)
    )

    def compute_weight(word, language):
        pseudocount = SMOOTHING_NGRAMS * word_totals[word] / counts.total()
        return (
            round(1e5 * math.log1p(counts[word, language] / pseudocount))
            if pseudocount
            else 0
        )

    def predict(words):
        weight_sums = {
            code: sum(compute_weight(word, code) for word in words) for code in n_titles
        }
        ngram_penalty = {
            code: -math.log1p(language_totals[code] / SMOOTHING_NGRAMS)
            for code in n_titles
        }
        scores = [
            (
                math.log(n_titles[code])
                + len(words) * ngram_penalty[code]
                + weight_sum / 1e5,
                code,
            )
            for code, weight_sum in weight_sums.items()
            if weight_sum
        ]
        return max(scores or [(n, code) for code, n in n_titles.items()])[1]

    return {rel_id: predict((title or "").split()) for rel_id, title, _ in rows}


@pytest.mark.parametrize("broadcast_weights", [0, 100, 10_000])
def test_predictions_are_independent_of_broadcast_weight_limit(
    spark, monkeypatch, broadcast_weights
):
    rng = random.Random(6)
    rows = [
        (n, " ".join(rng.choices(WORDS[n % 7 * 3 :], k=rng.randint(0, 12))), n % 7)
        for n in range(400)
    ]
    rows += [(401, "zu", 20), (402, "zu", 21), (403, "", 22)]
    rows += [(404, "xy", None), (405, None, 1), (406, "zu xy", None)]
    monkeypatch.setattr(release_language, "BROADCAST_WEIGHTS", broadcast_weights)
    monkeypatch.setattr(language_scores, "WORKING_CELLS", 50)
    predictions, _ = predict_languages(spark.createDataFrame(rows, RELEASE_SCHEMA))
    assert dict(
        predictions["rel_id", "predicted_language"].collect()
    ) == compute_expected_predictions(rows)


@pytest.mark.parametrize("trained", [None, 7])
def test_falls_back_to_majority_language_without_training_ngrams(spark, trained):
    release = spark.createDataFrame(
        [(1, "1999", trained), (5, "Blue", 3)], RELEASE_SCHEMA
    )
    predictions, majority_language = predict_languages(release)
    assert predictions.dtypes[-1] == ("predicted_language", "bigint")
    assert [
        majority_language,
        *(row.predicted_language for row in predictions.collect()),
    ] == [trained] * 3


def test_prediction_does_not_shuffle_all_title_language_pairs(spark):
    rng = random.Random(7)
    rows = [(n, " ".join(rng.choices(WORDS, k=6)), n % 61) for n in range(4_000)]
    release = spark.createDataFrame(rows, RELEASE_SCHEMA)
    assert (
        len(rows)
        < count_shuffled_or_stored_rows(lambda: predict_languages(release)[0])
        < 30 * len(rows)
    )
