"""Schemas and readers for the corpus tables, stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def is_approved() -> Column:
    """Return whether a ``labels`` row is rated good and not toxic; null if quality is unknown."""
    return (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)


def approved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as approved."""
    return read_table(spark, data_dir, "labels").filter(is_approved()).select("doc_id")
