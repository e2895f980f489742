"""XML reader that maps element text to ``val``, ``id`` attributes to ``zid`` and repeats to arrays.

Spark's XML reader processes each file in a single task, and its parser drops or alters text around
comments, attributes and inline markup. Files are therefore split as text, and records are parsed
in batches with the standard library's parser.
"""

from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, LongType, StructType

from linernotes.schemas.nested import source_field_name
from linernotes.sources import xml_elements
from linernotes.sources.lines import Paths, get_valid_records, scan_text
from linernotes.sources.xml_elements import (
    SEGMENT_SCHEMA,
    gather_records,
    parse_record,
    split_records,
)
from linernotes.storage.scratch import materialize

# Pickle the parsing module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xml_elements)


def _schema_to_layout(data_type: DataType):
    match data_type:
        case StructType():
            return {
                f.name: (source_field_name(f.name), _schema_to_layout(f.dataType))
                for f in data_type
            }
        case ArrayType():
            return [_schema_to_layout(data_type.elementType)]
        case LongType():
            return int
    return str


def parse_xml(lines: DataFrame, row_tag: str, schema: StructType) -> DataFrame:
    """Parse one XML record per row.

    A row is well-formed if it is exactly one complete ``row_tag`` element whose ids are integers,
    empty or absent. A field holds all the text in its element, excluding comments and inline tags,
    or null if there is none. Unknown elements are ignored. If a non-array element is repeated, the
    first occurrence is used.
    """
    layout = _schema_to_layout(schema)
    record_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array(
            [parse_record(t, row_tag, layout) for t in texts.to_pylist()], record_type
        )

    # Mark the UDF nondeterministic so that predicate pushdown does not cause a second parse.
    parsed_df = lines.withColumn("record", parse.asNondeterministic()("raw_line"))
    return parsed_df.select(
        *lines.columns, F.isnotnull("record").alias("well_formed"), "record"
    )


def _merge_split_boundaries(boundary_segments_df: DataFrame, row_tag: str) -> DataFrame:
    """Reassemble records that span file splits from each split's first and last segments."""

    @F.arrow_udf("array<string>")
    def split_records_udf(texts: pa.Array) -> pa.Array:
        records = [split_records(text, row_tag) for text in texts.to_pylist()]
        return pa.array(records, pa.list_(pa.string()))

    file_window = Window.partitionBy("file_name").orderBy("split", "opens")
    sorted_segments = F.sort_array(F.collect_list(F.struct("split", "raw_line")))[
        "raw_line"
    ]
    return (
        boundary_segments_df.withColumn(
            "stretch", F.count_if("opens").over(file_window)
        )
        .groupBy("file_name", "stretch")
        .agg(F.array_join(sorted_segments, "").alias("text"))
        .select("file_name", F.explode(split_records_udf("text")).alias("raw_line"))
    )


def read_xml_records(spark: SparkSession, paths: Paths, row_tag: str) -> DataFrame:
    """Read XML files as one row per record, ready for :func:`parse_xml`.

    Records are detected by their tags, regardless of indentation or line breaks, and large files
    are split across tasks. Declarations, comments and an enclosing ``<artists>`` or ``<labels>``
    are skipped. Any other text between records becomes its own malformed row, so nothing is
    silently dropped. A task cannot see markup opened before its split, so a complete record inside
    a comment or CDATA section is treated as a real record.
    """
    fragments_df = scan_text(spark, paths, separator=f"<{row_tag}").select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    )
    gather_fn = partial(gather_records, row_tag=row_tag)
    segments_df = materialize(
        fragments_df.mapInArrow(gather_fn, from_arrow_schema(SEGMENT_SCHEMA))
    )
    is_complete = F.col("opens") & F.col("closes")
    return (
        segments_df.where(is_complete)
        .select("file_name", "raw_line")
        .union(_merge_split_boundaries(segments_df.where(~is_complete), row_tag))
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def read_nested_xml(
    spark: SparkSession, paths: Paths, row_tag: str, schema: StructType
) -> DataFrame:
    """Read the well-formed records of XML files, with the same schema as JSON documents."""
    return get_valid_records(
        parse_xml(read_xml_records(spark, paths, row_tag), row_tag, schema)
    )
