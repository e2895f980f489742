"""Read delivered files as rows of ``(file_name, line_id, raw_line)``.

Every parser takes these rows, whether they come from files or from the line archive, and adds
``well_formed`` and the parsed ``record``. Each line is one record, so files can be split across
tasks and a malformed line never affects adjacent records.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.arrays import with_pushdown_barrier
from linernotes.operators.ordering import add_row_numbers_by_run
from linernotes.storage.scratch import materialize

Paths = str | Sequence[str]
Parser = Callable[[DataFrame], DataFrame]


def to_lines_df(text_df: DataFrame, in_parts: bool = False) -> DataFrame:
    """Convert a batch or streaming text scan to ``(file_name, raw_line)`` rows.

    With ``in_parts``, each directory of part files is treated as one logical file.
    """
    file_path = F.col("_metadata.file_path")
    file_name = F.col("_metadata.file_name")
    line = F.col("value")
    parent_dir = F.left(file_path, F.length(file_path) - F.length(file_name) - 1)
    return text_df.select(
        (parent_dir if in_parts else file_path).alias("file_name"),
        F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r")))
        .otherwise(line)
        .alias("raw_line"),
    )


def scan_text(spark: SparkSession, paths: Paths, separator: str = "\n") -> DataFrame:
    """Read files, directories or globs as text rows delimited by ``separator``."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, lineSep=separator, recursiveFileLookup=True)


def read_lines(spark: SparkSession, paths: Paths, in_parts: bool = False) -> DataFrame:
    """Read files with :func:`to_lines_df`, adding a unique ``line_id`` that implies no order."""
    lines = to_lines_df(scan_text(spark, paths), in_parts)
    return lines.withColumn("line_id", F.monotonically_increasing_id())


def _scan_ordered_lines(
    spark: SparkSession, paths: Paths, transform: Parser, in_parts: bool
) -> DataFrame:
    input_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    lines = transform(
        to_lines_df(scan_text(spark, paths), in_parts).withColumn("split", input_split)
    )
    return add_row_numbers_by_run(lines, F.col("split"), "line_id").drop("split")


def read_lines_in_order(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files with a sequential ``line_id`` in path order. Writes a copy to scratch storage."""
    return _scan_ordered_lines(spark, paths, lambda lines: lines, in_parts=False)


def unpack_files(lines: DataFrame, folder: str) -> str:
    """Restore archived lines as files under the new directory ``folder`` and return its path.

    Each file becomes a directory of part files, so that no task has to write a whole file. Read
    them back with ``in_parts``.
    """
    output_df = lines.select(F.url_encode("file_name").alias("file"), "raw_line")
    output_df.write.partitionBy("file").text(folder)
    return folder


def with_parsed_column(lines: DataFrame, parse_expr: Column) -> DataFrame:
    """Add a ``parsed`` column that is evaluated once per line, regardless of downstream filters."""
    return lines.withColumn("parsed", with_pushdown_barrier(parse_expr))


def _select_parse_results(parsed_df: DataFrame) -> DataFrame:
    """Set ``record`` to null for malformed lines and ``raw_line`` to null for well-formed lines."""
    well_formed = F.col("well_formed")
    return parsed_df.withColumns(
        {
            "record": F.when(well_formed, F.col("record")),
            "raw_line": F.when(~well_formed, F.col("raw_line")),
        }
    )


def parse_and_materialize(lines: DataFrame, parser: Parser) -> DataFrame:
    """Parse lines and materialize the result so downstream steps avoid expensive reparsing."""
    return materialize(_select_parse_results(parser(lines)))


def parse_and_materialize_files(
    spark: SparkSession, paths: Paths, parser: Parser, in_parts: bool = False
) -> DataFrame:
    """Combine :func:`read_lines_in_order` and :func:`parse_and_materialize` in one scratch copy."""
    return _scan_ordered_lines(
        spark, paths, lambda lines: _select_parse_results(parser(lines)), in_parts
    )


def get_valid_records(parsed_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select any ``extra_columns``, followed by the record fields, from well-formed lines."""
    return parsed_df.filter("well_formed").select(*extra_columns, "record.*")
