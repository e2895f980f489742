"""Train/test splitting and accuracy evaluation on the holdout set."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.storage.warehouse import Layer

log = logging.getLogger(__name__)

# Ids divisible by this value are held out from training.
HOLDOUT_MODULUS = 5


def split_by_id(
    row_id: Column, is_labeled: Column, unlabeled_split: str = "unlabeled"
) -> Column:
    """Assign ``train``, ``test`` or ``unlabeled_split``. Splits by id keep duplicates together."""
    labeled_split = F.when(row_id % HOLDOUT_MODULUS == 0, "test").otherwise("train")
    return F.when(is_labeled, labeled_split).otherwise(unlabeled_split)


def accuracy(
    predictions_df: DataFrame, answer: str, prediction_columns: Mapping[str, Column]
) -> DataFrame:
    """Return one row with ``n_test`` and each prediction's test accuracy against ``answer``."""
    accuracies = [
        F.avg(prediction.eqNullSafe(F.col(answer)).cast("int")).alias(name)
        for name, prediction in prediction_columns.items()
    ]
    return predictions_df.filter(F.col("split") == "test").agg(
        F.count("*").alias("n_test"), *accuracies
    )


def publish_predictions(
    layer: Layer,
    name: str,
    predictions_df: DataFrame,
    answer: str,
    **prediction_columns: Column,
) -> DataFrame:
    """Write predictions to ``name``, then write their accuracy to ``<name>_accuracy`` and log it."""
    stored_df = layer.replace(name, predictions_df)
    accuracy_df = layer.replace(
        f"{name}_accuracy", accuracy(stored_df, answer, prediction_columns)
    )
    log.info("%s on held-out rows: %s", name, accuracy_df.first().asDict())
    return stored_df
