"""Plans that train models to impute missing values in the flat catalogue.

Rows with a known target are split by id into 80% training and 20% test data. Each plan writes its
predictions to the reporting layer, along with a separate table of test accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.learning.artist_kind import classify_artists
from linernotes.learning.evaluation import publish_predictions
from linernotes.learning.release_groups import predict_release_groups
from linernotes.learning.release_language import predict_languages
from linernotes.plans.inputs import open_inputs
from linernotes.storage.warehouse import Warehouse


def classify_artist_kind(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify each flat artist as a person or a band, including artists of unknown type.

    Features come from the name and sort name formats, which fields are populated, and how the
    nested catalogue uses the name.
    """
    inputs = open_inputs(spark, data_dir)
    return publish_predictions(
        Warehouse(spark, out).reporting,
        "artist_kind",
        classify_artists(inputs.typed("artist"), inputs.trusted("artist")),
        answer="known_kind",
        accuracy=F.col("predicted_kind"),
    )


def predict_release_language(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict each release's language from its title alone.

    Fills in missing values for the language report. Model accuracy is stored alongside a
    majority-class baseline.
    """
    predictions, majority_class = predict_languages(
        open_inputs(spark, data_dir).typed("release")
    )
    return publish_predictions(
        Warehouse(spark, out).reporting,
        "release_language",
        predictions,
        answer="known_language",
        accuracy=F.col("predicted_language"),
        constant_guess_accuracy=F.lit(majority_class),
    )


def recover_release_groups(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict a release group for each orphan or held-out release.

    Narrows ``orphan_release_candidates`` down to one group by the same artist, with a ``score``
    that editors can use to accept or review the match.
    """
    inputs = open_inputs(spark, data_dir)
    return publish_predictions(
        Warehouse(spark, out).reporting,
        "recovered_groups",
        predict_release_groups(inputs.typed("release"), inputs.typed("release_group")),
        answer="rel_group",
        accuracy=F.col("predicted_group"),
    )
