"""Predict a release group for orphaned releases.

Placeholder artists have so many groups that joining each release to all of its artist's groups is
infeasible. Instead, an exact nearest-neighbour search over the artist's distinct group titles finds
all those closest to the release title, ignoring edition notes. A model trained on releases with a
valid group reference then ranks these candidates and scores the best one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import character_ngrams, tokenize_words
from linernotes.learning.evaluation import split_by_id
from linernotes.learning.logistic import fit_logistic_regression
from linernotes.operators.joins import lookup_join
from linernotes.operators.nearest import nearest_sets
from linernotes.storage.scratch import materialize, materialize_all

_EDITION_NOTES_PATTERN = r"(?i)\([^()]*\)|\[[^\[\]]*\]|\b(?:disc|disk|cd) *[0-9]+"
_EXAMPLE_COLUMNS = ["rel_id", "artist_id", "rel_group", "split"]
_CORE_TITLE_KEYS = ["artist_id", "core"]
_FEATURES = ["same_title", "same_core", "likeness", "rivalry"]


def _with_normalized_titles(df: DataFrame, title_col: str) -> DataFrame:
    """Replace the title column with its normalized forms.

    ``wording`` is the core title (edition notes removed) and ``core`` is its hash. ``title`` and
    ``size`` are the hash and length of the full normalized title.
    """
    text = F.coalesce(title_col, F.lit(""))
    stripped = F.regexp_replace(text, _EDITION_NOTES_PATTERN, " ")
    full_title, core_title = (
        F.array_join(tokenize_words(col), " ") for col in (text, stripped)
    )
    derived_cols = {
        "title": F.xxhash64("whole"),
        "core": F.xxhash64("wording"),
        "size": F.length("whole"),
    }
    return (
        df.withColumn("whole", full_title)
        .withColumn(
            "wording", F.when(stripped == text, F.col("whole")).otherwise(core_title)
        )
        .withColumns(derived_cols)
        .drop(title_col, "whole")
    )


def _deduplicate_groups(groups: DataFrame, *keys: str) -> DataFrame:
    """Keep the group with the shortest title per ``keys``, as the model cannot tell them apart.

    ``rivalry`` is the log2 of the number of groups sharing those keys, rounded up.
    """
    group_id = F.min(F.struct("size", "rel_gr_id"))["rel_gr_id"].alias("rel_gr_id")
    representative = F.struct(group_id, F.ceil(F.log2(F.count("*"))).alias("rivalry"))
    return groups.groupBy(*keys).agg(representative.alias(f"by_{keys[-1]}"))


def _build_trigram_sets(titles: DataFrame) -> DataFrame:
    """Return the hashed trigrams of each artist's distinct core titles."""
    trigrams = F.array_distinct(
        character_ngrams(F.concat(F.lit(" "), "wording", F.lit(" ")), 3)
    )
    tokens = F.transform(trigrams, lambda trigram: F.xxhash64(trigram))
    core_titles = titles.select(*_CORE_TITLE_KEYS, "wording").distinct()
    return core_titles.select(
        F.struct(*_CORE_TITLE_KEYS).alias("item"), tokens.alias("tokens")
    )


def _find_nearest_groups(releases: DataFrame, groups: DataFrame) -> DataFrame:
    """Find the artist's most similar groups for each core title that has no exact match.

    Tied candidates differ only in the ``rivalry`` feature, so one is kept per value.
    """
    unmatched = lookup_join(
        releases, groups.select(*_CORE_TITLE_KEYS), _CORE_TITLE_KEYS, "left_anti"
    )
    trigram_sets = materialize_all(
        _build_trigram_sets(unmatched), _build_trigram_sets(groups)
    )
    nearest = nearest_sets(*trigram_sets, within="artist_id")
    matches = nearest.select("left_item", "similarity", "right_item.*")
    return (
        lookup_join(
            matches, _deduplicate_groups(groups, *_CORE_TITLE_KEYS), _CORE_TITLE_KEYS
        )
        .groupBy("left_item", "similarity", "by_core.rivalry")
        .agg(F.max("by_core").alias("near"))
        .groupBy("left_item", "similarity")
        .agg(F.collect_list("near").alias("nearest"))
        .select("left_item.*", "similarity", "nearest")
    )


def _build_candidate_features(releases: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row of discretized features per (release, candidate group) pair."""
    pairs = lookup_join(
        releases.drop("wording"),
        _find_nearest_groups(releases, groups),
        _CORE_TITLE_KEYS,
        "left",
    )
    for join_keys in ([*_CORE_TITLE_KEYS, "title"], _CORE_TITLE_KEYS, ["artist_id"]):
        pairs = lookup_join(
            pairs, _deduplicate_groups(groups, *join_keys), join_keys, "left"
        )
    candidate = F.coalesce("by_title", "by_core", "near", "by_artist_id")
    has_core_match = F.isnotnull("by_core")
    return pairs.withColumn("near", F.explode_outer("nearest")).select(
        *_EXAMPLE_COLUMNS,
        *(candidate[name].alias(name) for name in ("rel_gr_id", "rivalry")),
        F.isnotnull("by_title").alias("same_title"),
        has_core_match.alias("same_core"),
        F.coalesce(F.round("similarity", 1), has_core_match.cast("double")).alias(
            "likeness"
        ),
    )


def predict_release_groups(release: DataFrame, release_group: DataFrame) -> DataFrame:
    """Predict the best same-artist group and its ``score`` for orphaned and held-out releases.

    The model is fitted on the training split only. If there are no training examples, candidates
    are ranked by title similarity.
    """
    is_linked = F.col("rel_gr_id") == F.col("rel_group")
    groups = release_group.select("rel_gr_id", "artist_id", "rel_gr_name")
    examples = (
        release.select("rel_id", "artist_id", "rel_group", "rel_name")
        .distinct()
        .join(release_group.select("rel_gr_id"), is_linked, "left")
        .withColumn(
            "split", split_by_id(F.col("rel_id"), F.isnotnull("rel_gr_id"), "orphan")
        )
        .select(*_EXAMPLE_COLUMNS, "rel_name")
    )
    normalized_dfs = _with_normalized_titles(
        examples, "rel_name"
    ), _with_normalized_titles(groups, "rel_gr_name")
    pairs = materialize(_build_candidate_features(*materialize_all(*normalized_dfs)))
    is_training = F.col("split") == "train"
    has_candidate = F.isnotnull("rel_gr_id")
    train_df = pairs.filter(is_training & has_candidate)
    score = fit_logistic_regression(train_df, _FEATURES, is_linked, F.col("likeness"))
    best = F.max(
        F.when(has_candidate, F.struct(score.alias("score"), "likeness", "rel_gr_id"))
    )
    return (
        pairs.filter(~is_training)
        .groupBy(*_EXAMPLE_COLUMNS)
        .agg(best["rel_gr_id"].alias("predicted_group"), best["score"].alias("score"))
    )
