"""Predict a release's language from the character n-grams of its title, using naive Bayes.

The model is a sparse table with one weight per observed (n-gram, language) pair, so it covers every
training language, however many or rare they are. Each title is scored within a single task, which
avoids a cross join of titles and languages. The weights of the most common n-grams are broadcast,
and the remaining weights are joined to the titles that contain their n-grams.
"""

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.learning import language_scores
from linernotes.learning.evaluation import split_by_id
from linernotes.learning.language_scores import (
    WEIGHT_SCALE,
    LanguageModel,
    predict_language_indices,
)
from linernotes.operators.joins import lookup_join
from linernotes.storage.scratch import materialize, materialize_all

# Pickle the scoring module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(language_scores)

# Total n-gram pseudo-count per language, distributed by corpus frequency (Dirichlet smoothing).
# A language with few titles therefore needs distinctive n-grams to be predicted, and weights are
# only needed for the n-grams observed in it.
SMOOTHING_NGRAMS = 1_000

# Maximum number of weights to broadcast, at 4 bytes each. Does not affect predictions.
BROADCAST_WEIGHTS = 4_000_000


def _extract_title_ngrams(title: Column) -> Column:
    """Split the whole title into letter bigrams and word suffixes, which indicate its language."""
    text = F.concat(F.lower(F.coalesce(title, F.lit(""))), F.lit(" "))
    return F.regexp_extract_all(text, F.lit(r"\p{L}{1,3}+ |\p{L}{1,2}+"), 0)


def _hash_title_ngrams() -> Column:
    """Return the hashed n-grams of ``rel_name``."""
    return F.transform(
        _extract_title_ngrams(F.col("rel_name")), lambda ngram: F.xxhash64(ngram)
    )


def _compute_ngram_weights(counts: DataFrame) -> DataFrame:
    """Return ``(gram, language, weight)``: each observed n-gram's log-likelihood contribution."""
    corpus_count = F.sum("count").over(Window.partitionBy("gram"))
    pseudo_count = SMOOTHING_NGRAMS * corpus_count / counts.agg(F.sum("count")).scalar()
    weight = F.log1p(F.col("count") / pseudo_count).cast("decimal(8, 5)")
    return counts.select(
        "gram", "language", (weight * WEIGHT_SCALE).cast("int").alias("weight")
    )


def _compute_language_terms(train_df: DataFrame) -> DataFrame:
    """Return ``(language, prior, per_gram)``: the log prior and per-n-gram normalization term."""
    ngram_count = F.sum(F.size(_extract_title_ngrams(F.col("rel_name"))))
    return train_df.groupBy("language").agg(
        F.log(F.count("*")).alias("prior"),
        (-F.log1p(ngram_count / SMOOTHING_NGRAMS)).alias("per_gram"),
    )


def _build_broadcast_model(common_weights: DataFrame, terms: pa.Table) -> LanguageModel:
    """Build a model from a dense matrix of common n-gram weights and the per-language terms."""
    hashes, language_indices, weights = (
        column.to_numpy() for column in common_weights.toArrow().columns
    )
    ngrams, ngram_indices = np.unique(hashes, return_inverse=True)
    matrix = np.zeros((len(ngrams), len(terms)), np.int32)
    matrix[ngram_indices, language_indices] = weights
    return LanguageModel(
        ngrams, matrix, terms["prior"].to_numpy(), terms["per_gram"].to_numpy()
    )


def _with_rare_weights(names: DataFrame, rare_weights: DataFrame) -> DataFrame:
    """Add ``rare``: each title's non-broadcast n-gram weights, summed per matching language."""
    weight_sums = (
        names.withColumn("gram", F.explode(_hash_title_ngrams()))
        .join(rare_weights, "gram")
        .groupBy("rel_name", "slot")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("rel_name")
        .agg(F.collect_list(F.struct("slot", "weight")).alias("rare"))
    )
    return names.join(weight_sums, "rel_name", "left")


def _predict_title_languages(
    names: DataFrame, counts: DataFrame, terms: pa.Table
) -> DataFrame:
    """Return ``(rel_name, guess)``; ``guess`` is null if the title has no known n-grams."""
    spark = names.sparkSession
    language_codes = terms["language"].combine_chunks()
    language_indices = spark.createDataFrame(
        pa.table({"language": language_codes, "slot": np.arange(len(language_codes))})
    )
    weights = (
        _compute_ngram_weights(counts)
        .join(language_indices, "language")
        .select("gram", "slot", "weight")
    )
    weights = materialize(weights)
    common_ngrams = F.broadcast(
        counts.groupBy("gram")
        .agg((F.sum("count") * F.count("*")).alias("joined_rows"))
        .orderBy(F.desc("joined_rows"), "gram")
        .limit(BROADCAST_WEIGHTS // len(language_codes))
        .select("gram")
    )
    rare_weights_df = materialize(weights.join(common_ngrams, "gram", "left_anti"))
    model = _build_broadcast_model(
        weights.join(common_ngrams, "gram", "left_semi"), terms
    )
    # Broadcast plain arrays, because broadcast variables do not serialize class definitions.
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(counts.schema["language"].dataType)
    def predict_language(ngrams: pa.Array, rare_weights: pa.Array) -> pa.Array:
        return language_codes.take(
            predict_language_indices(
                LanguageModel(*broadcast_model.value), ngrams, rare_weights
            )
        )

    weighted_titles = _with_rare_weights(names, rare_weights_df)
    return weighted_titles.select(
        "rel_name", predict_language(_hash_title_ngrams(), "rare").alias("guess")
    )


def predict_languages(release: DataFrame) -> tuple[DataFrame, int | None]:
    """Predict a language for each distinct id, title and known language.

    Also returns the most frequent language in the training split. It is both the evaluation
    baseline and the fallback for titles that share no n-gram with the training data.
    """
    language = F.col("known_language")
    titles = materialize(
        release.select("rel_id", "rel_name", F.col("language").alias("known_language"))
        .distinct()
        .withColumn("split", split_by_id(F.col("rel_id"), language.isNotNull()))
    )
    train_df = titles.filter(F.col("split") == "train").withColumn("language", language)
    counts = (
        train_df.withColumn("gram", F.explode(_hash_title_ngrams()))
        .groupBy("gram", "language")
        .count()
    )
    counts, language_terms, names = materialize_all(
        counts, _compute_language_terms(train_df), titles.select("rel_name").distinct()
    )
    majority_language = language_terms.agg(
        F.max(F.struct("prior", "language"))["language"]
    ).first()[0]
    if majority_language is None:
        null_language = F.lit(None).cast(language_terms.schema["language"].dataType)
        return titles.withColumn("predicted_language", null_language), None

    # Break ties in favour of the highest language code.
    predictions = _predict_title_languages(
        names, counts, language_terms.toArrow().sort_by([("language", "descending")])
    )
    predicted_language = F.coalesce("guess", F.lit(majority_language)).alias(
        "predicted_language"
    )
    joined = lookup_join(titles, predictions, ["rel_name"], "left")
    return joined.select(*titles.columns, predicted_language), majority_language
