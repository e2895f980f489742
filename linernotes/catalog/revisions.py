"""Deduplicate and upsert artist and label documents that were delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.versions import latest_per_key


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per id by ``doc_no``, regardless of quality. Drops null ids."""
    keyed = documents.withColumn("_id", F.col("id.val")).dropna(subset="_id")
    return latest_per_key(keyed, ["_id"], ["doc_no"]).drop("_id")


def upsert_documents(staged: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``staged``, replacing all staged documents with a matching id.

    Updates are renumbered to follow the highest ``doc_no`` of the unchanged documents. This makes
    the upsert idempotent: reapplying it gives the same numbers, and so the same surrogate keys.
    """
    updated_ids = updates.select(F.col("id.val").alias("_id"))
    unchanged = staged.join(updated_ids, F.col("id.val") == F.col("_id"), "left_anti")
    max_doc_no = unchanged.agg(F.coalesce(F.max("doc_no"), F.lit(0))).scalar()
    offset = F.col("doc_no") - updates.agg(F.min("doc_no")).scalar()
    renumbered = updates.withColumn("doc_no", max_doc_no + 1 + offset)
    return unchanged.unionByName(renumbered, allowMissingColumns=True)
