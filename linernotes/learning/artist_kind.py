"""Classify each artist as a band or a person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import get_band_members, extract_band_mentions
from linernotes.functions.temporal import year_span
from linernotes.functions.text import tokenize_words
from linernotes.learning.evaluation import split_by_id
from linernotes.learning.logistic import fit_logistic_regression
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import union_with_source
from linernotes.schemas.flat import BAND_ARTIST_TYPE, PERSON_ARTIST_TYPE
from linernotes.storage.scratch import materialize

# Few bands stay active for more than this many years, whereas most people live longer.
LONG_SPAN_YEARS = 40


def _extract_nested_roles(artists: DataFrame) -> DataFrame:
    """Flag whether each name in the nested catalogue occurs as a band, member or real name."""
    names_by_role = {
        "names_band": extract_band_mentions(artists).select(
            F.col("name").alias("artist_name")
        ),
        "names_member": get_band_members(artists).select("name.val"),
        "names_person": artists.select("realname.val"),
    }
    occurrences_df = union_with_source(names_by_role, "role").dropna()
    return occurrences_df.groupBy("artist_name").agg(
        *(F.bool_or(F.col("role") == role).alias(role) for role in names_by_role)
    )


def _build_features() -> dict[str, Column]:
    name = F.col("artist_name")
    sort_name = F.col("sort_name")
    return {
        "sorted_by_family_name": sort_name.contains(","),
        "sorted_as_written": sort_name == name,
        "has_article": name.ilike("the %"),
        "has_conjunction": name.rlike(r"(?i)&| and "),
        "has_one_word": F.array_size(tokenize_words(name)) == 1,
        "has_gender": F.isnotnull("gender"),
        "has_begin_day": F.isnotnull("begin_day"),
        "has_ended": F.col("ended"),
        "has_long_span": year_span(F.col("begin_year"), F.col("end_year"))
        > LONG_SPAN_YEARS,
        "names_band": F.col("names_band"),
        "names_member": F.col("names_member"),
        "names_person": F.col("names_person"),
    }


def classify_artists(artist: DataFrame, nested_artists: DataFrame) -> DataFrame:
    """Return ``(artist_id, split, known_kind, predicted_kind, p_band)`` for every flat artist.

    Features cover the name and sort name formats, which personal details are populated, and the
    name's roles in the nested catalogue. The model is fit only on labels from the training split.
    """
    artist_type = F.col("artist_type")
    features = _build_features()
    known_kind = F.when(artist_type == PERSON_ARTIST_TYPE, "person").when(
        artist_type == BAND_ARTIST_TYPE, "band"
    )
    features_df = materialize(
        lookup_join(
            artist, _extract_nested_roles(nested_artists), ["artist_name"], "left"
        ).select(
            "artist_id",
            split_by_id(F.col("artist_id"), known_kind.isNotNull()).alias("split"),
            known_kind.alias("known_kind"),
            *(
                feature.eqNullSafe(True).alias(name)
                for name, feature in features.items()
            ),
        )
    )
    train_df = features_df.filter(F.col("split") == "train")
    p_band = fit_logistic_regression(
        train_df, list(features), F.col("known_kind") == "band", F.lit(0.0)
    )
    return features_df.select(
        "artist_id",
        "split",
        "known_kind",
        F.when(p_band >= 0.5, "band").otherwise("person").alias("predicted_kind"),
        p_band.alias("p_band"),
    )
