"""Pipeline stages that turn raw documents into packed training sequences, and their runner.

Each stage takes a Spark session, the previous stage's output documents, and the data directory.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.documents import get_unused_column_name
from linernotes.llm.minhash_dedup import drop_near_duplicates
from linernotes.llm.packing import tokenize_and_chunk, assign_chunks_to_sequences
from linernotes.llm.quality import drop_low_quality_documents, fit_quality_model
from linernotes.llm.secret_scan import redact_secrets
from linernotes.llm.staging import settle
from linernotes.llm.substring_dedup import remove_repeated_passages
from linernotes.llm.tables import approved_ids, read_table
from linernotes.llm.tokenizing import WORD_TOKENIZER, tokenizer_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and update ``n_chars``, if present, where the text length changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    length = F.length("text").cast("long")
    old_length_col = get_unused_column_name(docs, "length")
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return (
        transform(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )


def _deduplicate_passages(docs: DataFrame) -> DataFrame:
    metadata = F.struct("*").withField("text", F.lit(None).cast("string")).alias("row")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    all_words_removed = (F.col("n_removed") > 0) & (
        F.col("n_removed") == F.col("n_words")
    )
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return deduplicated.filter(~all_words_removed).select(updated_row).select("row.*")


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to those labelled as approved."""
    return drop_low_quality_documents(
        docs, fit_quality_model(docs, approved_ids(spark, data_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop documents that this leaves empty."""
    return _transform_texts(docs, _deduplicate_passages)


def mask_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials that appear to be live, keeping widely copied example values."""
    return _transform_texts(docs, redact_secrets)


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and chunk documents, assigning each chunk a position in a 2048-token sequence."""
    return assign_chunks_to_sequences(
        tokenize_and_chunk(docs, tokenizer_path(WORD_TOKENIZER), end_id=0)
    )


def run_stages(
    spark: SparkSession, stages: Iterable[Stage], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, materializing each result as Parquet."""
    docs = read_table(spark, data_dir, "documents")
    for stage in stages:
        docs = settle(stage(spark, docs, data_dir))
    return docs
