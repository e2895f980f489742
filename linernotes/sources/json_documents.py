"""Parse newline-delimited JSON documents with strict schema validation.

Spark's reader coerces any value to a string for string fields, rejects quoted numbers and ignores
content after the first object. Leaf fields are therefore parsed permissively, then validated and
cast with column expressions.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from linernotes.functions.cells import safe_integer
from linernotes.schemas.nested import DOCUMENT_SCHEMAS, source_field_name
from linernotes.sources.lines import (
    Parser,
    Paths,
    read_lines,
    get_valid_records,
    with_parsed_column,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _to_source_type(
    declared: DataType, id_type: DataType, text_type: DataType
) -> DataType:
    """Convert the declared type to use source field names and the given leaf types."""
    convert_type = partial(_to_source_type, id_type=id_type, text_type=text_type)
    match declared:
        case StructType():
            fields = [
                StructField(source_field_name(f.name), convert_type(f.dataType))
                for f in declared
            ]
            return StructType(fields)
        case ArrayType():
            return ArrayType(convert_type(declared.elementType))
        case LongType():
            return id_type
    return text_type


def _has_type_mismatch(value: Column, declared: DataType) -> Column:
    """Return true if any leaf value does not match its declared type; false or null otherwise."""
    match declared:
        case StructType():
            checks = (
                _has_type_mismatch(value[source_field_name(f.name)], f.dataType)
                for f in declared
            )
            return reduce(or_, checks)
        case ArrayType():
            return F.exists(
                value, lambda element: _has_type_mismatch(element, declared.elementType)
            )
        case LongType():
            return value.isNotNull() & safe_integer(value).isNull()
    return ~F.schema_of_variant(value).isin("STRING", "VOID")


def parse_json(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse one document per line.

    A line is well-formed if it is a single object whose known fields are null or of the expected
    type. Ids may be quoted, missing keys are null and unknown keys are ignored.
    """
    permissive_schema = _to_source_type(schema, StringType(), VariantType()).add(
        "_seal", StringType()
    )
    envelope_schema = (
        StructType()
        .add("items", ArrayType(permissive_schema))
        .add("corrupt", StringType())
    )
    # Wrap the line in hash sentinels to detect extra content. A line cannot contain its own hash,
    # so both sentinels are adjacent to the document only if nothing else is on the line.
    line_hash = F.md5("raw_line")
    envelope_template = F.lit('{"items":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}')
    wrapped_json = F.printf(envelope_template, line_hash, "raw_line")
    start_sentinel, document, end_sentinel = (
        F.get("parsed.items", index) for index in range(3)
    )
    well_formed = (
        F.col("parsed.corrupt").isNull()
        & document.isNotNull()
        & F.array(start_sentinel["_seal"], end_sentinel["_seal"]).eqNullSafe(
            F.array_repeat(line_hash, 2)
        )
        & ~_has_type_mismatch(document, schema).eqNullSafe(True)
    )
    record = document.dropFields("_seal").try_cast(schema)
    return with_parsed_column(
        lines, F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)
    ).select(*lines.columns, well_formed.alias("well_formed"), record.alias("record"))


def make_document_parser(kind: str) -> Parser:
    """Return :func:`parse_json` bound to the ``artist`` or ``label`` document schema."""
    return partial(parse_json, schema=DOCUMENT_SCHEMAS[kind])


def read_nested_json(
    spark: SparkSession, paths: Paths, schema: StructType | None = None
) -> DataFrame:
    """Read well-formed documents from JSON files. Spark infers the schema if none is given."""
    if schema is None:
        return spark.read.json(paths, mode="DROPMALFORMED")
    return get_valid_records(
        parse_json(read_lines(spark, paths).drop("line_id"), schema)
    )


def to_json_line(document: Column, schema: StructType) -> Column:
    """Serialize a document to JSON with source field names; the inverse of :func:`parse_json`."""
    return F.to_json(document.cast(_to_source_type(schema, LongType(), StringType())))
