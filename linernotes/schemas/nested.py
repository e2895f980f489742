"""Nested catalog schemas: one document per artist or label."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The editor-assigned data quality rating that marks a document as untrusted.
INCORRECT_QUALITY = "Entirely Incorrect"

# Maps table field names to source file field names where they differ.
_SOURCE_FIELD_NAMES = {"val": "Val", "zid": "Zid", "parentlabel": "parentLabel"}


def source_field_name(field: str) -> str:
    """Return the JSON key or XML tag for a document field."""
    return _SOURCE_FIELD_NAMES.get(field, field)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ID = _struct(val=LongType())
_TEXT = _struct(val=StringType())
_REFERENCE = _struct(val=StringType(), zid=LongType())
_URLS = _struct(url=ArrayType(_TEXT))

DOCUMENT_SCHEMAS = {
    "artist": _struct(
        id=_ID,
        name=_TEXT,
        realname=_TEXT,
        profile=_TEXT,
        data_quality=_TEXT,
        groups=_struct(name=ArrayType(_REFERENCE)),
        aliases=_struct(name=ArrayType(_REFERENCE)),
        namevariations=_struct(name=ArrayType(_TEXT)),
        urls=_URLS,
    ),
    "label": _struct(
        id=_ID,
        name=_TEXT,
        contactinfo=_TEXT,
        profile=_TEXT,
        data_quality=_TEXT,
        parentlabel=_REFERENCE,
        sublabels=_struct(label=ArrayType(_struct(zid=LongType()))),
        urls=_URLS,
    ),
}


def staged_schema(kind: str) -> StructType:
    """Return the document schema with ``doc_no``, a unique load sequence number, prepended."""
    return StructType([StructField("doc_no", LongType()), *DOCUMENT_SCHEMAS[kind]])
