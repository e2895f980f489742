"""Tests that models perform well on holdout data without label leakage."""

import random

import pytest
from pyspark.sql import functions as F

from linernotes.learning import logistic
from linernotes.learning.artist_kind import classify_artists
from linernotes.learning.release_groups import predict_release_groups
from linernotes.learning.release_language import predict_languages
from linernotes.operators import nearest
from linernotes.operators.joins import fanout_join
from linernotes.plans import learning
from linernotes.plans.inputs import open_inputs
from tests.helpers import to_multiset, largest_task_share, run_sql
from tests.made_up_data import write_tables


def compute_holdout_accuracy(rows, label_column, prediction_column):
    holdout = [row for row in rows if row.split == "test"]
    return sum(row[label_column] == row[prediction_column] for row in holdout) / len(
        holdout
    )


def test_fitted_probability_matches_positive_rate_per_feature_pattern(spark):
    train_df = spark.range(2_000).selectExpr("id", "id < 1000 AS early")
    target = F.col("id") % 10 < F.when(F.col("early"), 9).otherwise(2)
    probability = logistic.fit_logistic_regression(
        train_df, ["early"], target, F.lit(0.0)
    )
    fitted = dict(train_df.select("early", probability).distinct().collect())
    assert fitted == pytest.approx({True: 0.9, False: 0.2}, abs=0.005)


def test_perfect_separation_gives_probabilities_near_zero_and_one(spark):
    train_df = spark.range(40)
    probability = logistic.fit_logistic_regression(
        train_df, ["id"], F.col("id") >= 20, F.lit(0.0)
    )
    fitted = dict(train_df.select("id", probability).collect())
    assert fitted[0] < fitted[15] < 0.01 and 0.99 < fitted[25] <= fitted[39] <= 1


def test_high_cardinality_features_are_rejected(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_PATTERNS", 10)
    with pytest.raises(ValueError, match="too many patterns"):
        logistic.fit_logistic_regression(
            spark.range(11), ["id"], F.col("id") > 5, F.lit(0.0)
        )


def test_artist_kind_accuracy_exceeds_threshold(spark, sample_dir, warehouse):
    rows = learning.classify_artist_kind(spark, sample_dir, warehouse.root).collect()
    report = warehouse.reporting.table("artist_kind_accuracy").first()
    assert report.accuracy == pytest.approx(
        compute_holdout_accuracy(rows, "known_kind", "predicted_kind")
    )
    assert report.accuracy > 0.9


def test_language_accuracy_exceeds_constant_baseline(spark, sample_dir, warehouse):
    rows = learning.predict_release_language(
        spark, sample_dir, warehouse.root
    ).collect()
    report = warehouse.reporting.table("release_language_accuracy").first()
    expected = compute_holdout_accuracy(rows, "known_language", "predicted_language")
    assert report.accuracy == pytest.approx(expected)
    assert report.accuracy > report.constant_guess_accuracy + 0.25


def test_release_group_accuracy_exceeds_threshold(spark, sample_dir, warehouse):
    rows = learning.recover_release_groups(spark, sample_dir, warehouse.root).collect()
    report = warehouse.reporting.table("recovered_groups_accuracy").first()
    assert report.accuracy == pytest.approx(
        compute_holdout_accuracy(rows, "rel_group", "predicted_group")
    )
    assert report.accuracy > 0.9


def test_every_artist_gets_a_probability(spark, any_dir):
    rows = learning.classify_artist_kind(spark, any_dir).collect()
    _, artist_ids = run_sql(any_dir, "SELECT artist_id FROM flat_artist")
    assert to_multiset(row[:1] for row in rows) == to_multiset(artist_ids)
    for row in rows:
        assert 0 <= row.p_band <= 1
        assert (row.predicted_kind == "band") == (row.p_band >= 0.5)
        expected_split = "train" if row.artist_id % 5 else "test"
        assert row.split == (expected_split if row.known_kind else "unlabeled")


def test_every_title_gets_one_language_from_training(spark, any_dir):
    rows = learning.predict_release_language(spark, any_dir).collect()
    titles_df = (
        open_inputs(spark, any_dir)
        .typed("release")
        .select("rel_id", "rel_name", "language")
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(titles_df.distinct())
    training_languages = {row.known_language for row in rows if row.split == "train"}
    assert {row.predicted_language for row in rows} <= training_languages
    predictions = {(row.rel_name, row.predicted_language) for row in rows}
    assert len(predictions) == len({row.rel_name for row in rows})


def test_predicted_groups_belong_to_same_artist(spark, any_dir):
    rows = learning.recover_release_groups(spark, any_dir).collect()
    artist_by_group = dict(
        run_sql(any_dir, "SELECT rel_gr_id, artist_id FROM flat_release_group")[1]
    )
    _, releases = run_sql(
        any_dir, "SELECT DISTINCT rel_id, artist_id, rel_group FROM flat_release"
    )
    expected = [
        release
        for release in releases
        if release[2] not in artist_by_group or release[0] % 5 == 0
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for row in rows:
        assert row.split == ("test" if row.rel_group in artist_by_group else "orphan")
        if row.artist_id in artist_by_group.values():
            assert (
                artist_by_group[row.predicted_group] == row.artist_id
                and 0 <= row.score <= 1
            )
        else:
            assert row.predicted_group is None and row.score is None


def overwrite_holdout_values(df, id_column, column, value):
    return df.withColumn(
        column, F.when(df[id_column] % 5 == 0, value).otherwise(df[column])
    )


def test_holdout_artist_types_do_not_leak_into_predictions(spark, sample_dir):
    data = open_inputs(spark, sample_dir)
    artist = data.typed("artist")
    swapped_df = overwrite_holdout_values(
        artist, "artist_id", "artist_type", 3 - artist.artist_type
    )
    before, after = (
        classify_artists(df, data.trusted("artist")) for df in (artist, swapped_df)
    )
    assert to_multiset(before["artist_id", "p_band"]) == to_multiset(
        after["artist_id", "p_band"]
    )


def test_holdout_languages_do_not_leak_into_predictions(spark, sample_dir):
    release = open_inputs(spark, sample_dir).typed("release")
    before, after = (
        predict_languages(df)[0].select("rel_name", "predicted_language").distinct()
        for df in (
            release,
            overwrite_holdout_values(release, "rel_id", "language", 777),
        )
    )
    assert to_multiset(before) == to_multiset(after)


def test_holdout_release_groups_do_not_leak_into_predictions(spark, sample_dir):
    data = open_inputs(spark, sample_dir)
    release = data.typed("release")
    unlinked_df = overwrite_holdout_values(
        release, "rel_id", "rel_group", -release.rel_group
    )
    before, after = (
        predict_release_groups(df, data.typed("release_group")).drop(
            "rel_group", "split"
        )
        for df in (release, unlinked_df)
    )
    assert to_multiset(before) == to_multiset(after)


@pytest.mark.parametrize(
    ("trained_type", "p_band"), [("1", 0.0), ("2", 1.0), (None, 0.0)]
)
def test_falls_back_to_base_rate_when_training_class_is_missing(
    spark, tmp_path, trained_type, p_band
):
    artists = [
        {"artist_id": 1, "artist_type": trained_type},
        {"artist_id": 5, "artist_type": "2"},
    ]
    predictions = learning.classify_artist_kind(
        spark, write_tables(tmp_path, flat_artist=artists)
    )
    assert [row.p_band for row in predictions.collect()] == [p_band, p_band]


def test_predicts_every_language_with_many_imbalanced_classes(spark):
    def make_title(language):
        return "".join(chr(0x4E00 + 8 * language + offset) for offset in range(8))

    rare_df = spark.createDataFrame(
        [
            (10 * language + n, make_title(language), language)
            for language in range(300)
            for n in (0, 1)
        ],
        "rel_id bigint, rel_name string, language bigint",
    )
    common_df = spark.range(10_000, 15_000).selectExpr(
        "id", "'Blue Night ' || id", "999L"
    )
    predictions, majority_language = predict_languages(rare_df.union(common_df))
    holdout = predictions.filter("split = 'test'").collect()
    assert (
        majority_language == 999 and len({row.known_language for row in holdout}) == 301
    )
    assert all(row.predicted_language == row.known_language for row in holdout)


def get_proposed_titles(spark, releases, groups):
    """Return the predicted group title for each orphan release, given as (artist_id, title)."""
    release = spark.createDataFrame(
        [(n, -1, *row) for n, row in enumerate(releases)],
        "rel_id bigint, rel_group bigint, artist_id bigint, rel_name string",
    )
    release_group = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(groups)],
        "rel_gr_id bigint, artist_id bigint, rel_gr_name string",
    )
    predictions = (
        predict_release_groups(release, release_group).orderBy("rel_id").collect()
    )
    return [groups[row.predicted_group][1] for row in predictions]


def test_prefers_most_similar_title_over_shorter_ones_without_requiring_shared_words(
    spark,
):
    groups = [(1, "Night Sessions"), (1, "Blue Night"), (1, "The Blue Night Sessions")]
    groups += [(2, "Go"), (2, "Wonderwall"), (3, "Wonderwal")]
    predicted = get_proposed_titles(
        spark, [(1, "Blue Night Sessions"), (2, "Wonderwal")], groups
    )
    assert predicted == ["The Blue Night Sessions", "Wonderwall"]


def test_predicted_group_similarity_matches_brute_force_search(spark):
    rng = random.Random(3)

    def make_row():
        words = ("".join(rng.choices("abcde", k=3)) for _ in range(rng.randint(1, 3)))
        return rng.choice([0, rng.randrange(20), rng.randrange(20)]), " ".join(words)

    def compute_jaccard(*titles):
        a, b = (
            {f" {title} "[n : n + 3] for n in range(len(title))} for title in titles
        )
        return len(a & b) / len(a | b)

    releases = [make_row() for _ in range(300)]
    groups = [make_row() for _ in range(600)]
    for (artist, title), predicted in zip(
        releases, get_proposed_titles(spark, releases, groups)
    ):
        best_score = max(
            compute_jaccard(title, group_title)
            for group_artist, group_title in groups
            if group_artist == artist
        )
        assert compute_jaccard(title, predicted) == best_score


def test_skewed_artist_search_prunes_candidates_and_balances_tasks(spark, monkeypatch):
    rng, join_results = random.Random(4), []
    titles = ["".join(rng.choices("abcdefghijkl", k=14)) for _ in range(9_000)]
    groups = [(n if n % 3 else 0, title) for n, title in enumerate(titles)]

    def join_spy(*args):
        join_results.append(fanout_join(*args))
        return join_results[-1]

    monkeypatch.setattr(nearest, "fanout_join", join_spy)
    releases = [(0, title[:-1]) for title in titles[::3]]
    assert get_proposed_titles(spark, releases, groups) == titles[::3]
    assert (
        sum(pairs_df.count() for pairs_df in join_results) < 0.05 * len(releases) ** 2
    )
    assert max(map(largest_task_share, join_results)) < 1 / 3
