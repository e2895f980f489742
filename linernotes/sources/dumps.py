"""Read headerless TSV dumps, treating quotes and backslashes as literal characters."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.cells import null_if_empty, safe_integer
from linernotes.schemas.flat import FlatTable
from linernotes.session import reuse_expression
from linernotes.sources.lines import Paths, read_lines, with_parsed_column
from linernotes.storage import filesystem


def _split_fields() -> Column:
    return F.split("raw_line", "\t")


def _field_count() -> Column:
    """Count the fields in a line without the cost of splitting it."""
    return (
        F.octet_length("raw_line")
        - F.octet_length(F.replace("raw_line", F.lit("\t")))
        + 1
    )


@reuse_expression
def _is_well_formed(width: int) -> Column:
    row_id = safe_integer(F.substring_index("raw_line", "\t", 1))
    return (_field_count() == width) & row_id.isNotNull()


@reuse_expression
def _parse_field(position: int, is_integer: bool) -> Column:
    raw_value = F.get("parsed", position)
    return safe_integer(raw_value) if is_integer else null_if_empty(raw_value)


def _parse_record(table: FlatTable) -> Column:
    fields = (
        _parse_field(position, is_integer=position == 0)
        for position in range(len(table.columns))
    )
    return F.struct(*fields).cast(table.dump_schema)


def parse_dump(lines: DataFrame, table: FlatTable) -> DataFrame:
    """Parse lines using the table's dump schema.

    A line is well-formed if it has the expected field count and its first field is an integer.
    Other fields remain strings, including null markers; empty fields become null.
    """
    result_columns = {
        "well_formed": _is_well_formed(len(table.columns)),
        "record": _parse_record(table),
    }
    return (
        lines.withColumn("parsed", _split_fields())
        .withColumns(result_columns)
        .drop("parsed")
    )


def parse_dump_records(lines: DataFrame, table: FlatTable) -> DataFrame:
    """Parse well-formed lines into records, dropping any number of malformed lines."""
    valid_df = with_parsed_column(
        lines.filter(_is_well_formed(len(table.columns))), _split_fields()
    )
    return valid_df.select(_parse_record(table).alias("record")).select("record.*")


def read_dump(spark: SparkSession, paths: Paths, table: FlatTable) -> DataFrame:
    """Read files, directories or globs and parse them with :func:`parse_dump_records`."""
    return parse_dump_records(read_lines(spark, paths).drop("line_id"), table)


def find_dumps(spark: SparkSession, dump_dir: str) -> dict[str, list[str]]:
    """Group dump paths by table: ``area``, ``area.tsv`` and ``area-2.tsv.gz`` map to ``area``."""
    paths_by_table: dict[str, list[str]] = {}
    for entry in filesystem.list_dir(spark, dump_dir):
        paths_by_table.setdefault(re.split(r"[-.]", entry)[0], []).append(
            f"{dump_dir}/{entry}"
        )
    return paths_by_table


class InferredField(NamedTuple):
    """Column statistics used to infer a field's type in a dump with no declared schema."""

    position: int
    n_filled: int
    n_integers: int

    @property
    def is_integer(self) -> bool:
        return 0 < self.n_filled == self.n_integers

    @property
    def name(self) -> str:
        return f"{'int64' if self.is_integer else 'string'}_field_{self.position}"


def infer_schema(lines: DataFrame) -> list[InferredField]:
    """Infer field types from lines with the most common field count; ties use the larger count.

    Lines are not sampled, so a single null marker causes its column to be inferred as a string.
    """
    field_counts_df = lines.groupBy(_field_count().alias("width")).count()
    modal_width_df = (
        field_counts_df.orderBy(F.desc("count"), F.desc("width"))
        .limit(1)
        .select("width")
    )
    value = F.col("value")
    field_stats_df = (
        lines.filter(_field_count() == modal_width_df.scalar())
        .select(F.posexplode(_split_fields()).alias("position", "value"))
        .groupBy("position")
        .agg(F.count_if(value != ""), F.count(safe_integer(value)))
    )
    return sorted(InferredField(*row) for row in field_stats_df.collect())


def apply_schema(lines: DataFrame, fields: list[InferredField]) -> DataFrame:
    """Parse lines with the expected field count into typed columns named by type and position."""
    columns = [
        _parse_field(field.position, field.is_integer).alias(field.name)
        for field in fields
    ]
    return with_parsed_column(
        lines.filter(_field_count() == len(fields)), _split_fields()
    ).select(*columns)


def read_dump_inferred(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read dump files using an inferred schema."""
    lines = read_lines(spark, paths).select("raw_line")
    return apply_schema(lines, infer_schema(lines))
