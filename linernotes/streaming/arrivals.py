"""File stream sources, and helpers that replay stored data as a stream for backfills."""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from linernotes.sources.lines import to_lines_df, read_lines, unpack_files
from linernotes.storage import filesystem
from linernotes.storage.series import VersionedDirectory

# Maximum number of files per micro-batch.
FILES_PER_BATCH = 1_000

# Target number of micro-batches per replay. Data rewritten into files for a replay uses small row
# groups, so that a batch with few files is still split across many tasks.
TARGET_REPLAY_BATCHES = 3
REPLAY_ROWS_PER_FILE = 5_000_000
REPLAY_ROW_GROUP_BYTES = 8 * 2**20


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def read_text_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    in_parts: bool = False,
) -> DataFrame:
    """Stream ``(file_name, raw_line)`` from text files as they arrive in a directory tree."""
    reader = _create_stream_reader(spark, files_per_batch)
    return to_lines_df(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True), in_parts
    )


def _compute_files_per_batch(source_df: DataFrame) -> int:
    return (
        min(
            math.ceil(len(source_df.inputFiles()) / TARGET_REPLAY_BATCHES),
            FILES_PER_BATCH,
        )
        or 1
    )


def _get_or_create_replay_dir(
    spark: SparkSession, landing_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Return the latest committed version in ``landing_dir``, or create one with ``write_fn``."""
    versions = VersionedDirectory(spark, landing_dir)
    if not (folder := versions.latest()):
        folder = versions.new_folder()
        write_fn(folder)
    return folder


def replay_rows(df: DataFrame, landing_dir: str) -> DataFrame:
    """Replay all rows, unchanged, as a stream of several files stored in ``landing_dir``."""

    def write_replay_files(folder: str) -> None:
        rows_per_file = min(
            math.ceil(df.count() / TARGET_REPLAY_BATCHES), REPLAY_ROWS_PER_FILE
        )
        writer = df.write.option("parquet.block.size", REPLAY_ROW_GROUP_BYTES)
        writer.option("maxRecordsPerFile", rows_per_file).parquet(folder)

    spark = df.sparkSession
    folder = _get_or_create_replay_dir(spark, landing_dir, write_replay_files)
    replay_df = spark.read.schema(df.schema).parquet(folder)
    return read_parquet_stream(
        spark, folder, df.schema, _compute_files_per_batch(replay_df)
    )


def replay_table(
    spark: SparkSession, path: str, schema: StructType, landing_dir: str
) -> DataFrame:
    """Replay a Parquet table as a stream, reading in place unless it has too few files to batch."""
    source_df = spark.read.schema(schema).parquet(path)
    if len(source_df.inputFiles()) < TARGET_REPLAY_BATCHES or filesystem.exists(
        spark, landing_dir
    ):
        return replay_rows(source_df, landing_dir)
    return read_parquet_stream(spark, path, schema, _compute_files_per_batch(source_df))


def replay_lines(lines_df: DataFrame, landing_dir: str) -> DataFrame:
    """Restore archived lines to their original files in ``landing_dir`` and stream those files."""
    spark = lines_df.sparkSession
    folder = _get_or_create_replay_dir(
        spark, landing_dir, partial(unpack_files, lines_df)
    )
    return read_text_stream(
        spark,
        folder,
        _compute_files_per_batch(read_lines(spark, folder)),
        in_parts=True,
    )
