"""Convert XML records to loadable JSON, tracking every record that fails to parse."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.concurrency import run_concurrently
from linernotes.functions.arrays import element_count
from linernotes.operators.nesting import flatten_fields
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.sources.json_documents import to_json_line
from linernotes.sources.lines import parse_and_materialize
from linernotes.sources.xml_documents import parse_xml


def convert_xml(lines: DataFrame, kind: str, folder: str) -> DataFrame:
    """Write well-formed records to ``<folder>/<kind>`` and malformed ones to ``<kind>_malformed``.

    Both outputs are newline-delimited JSON and must not already exist. The XML is parsed once.
    Returns ``(line_id, converted, record)`` per input row, with a null record if parsing failed.
    """
    is_converted = F.col("well_formed")
    parsed_df = parse_and_materialize(
        lines, partial(parse_xml, row_tag=kind, schema=DOCUMENT_SCHEMAS[kind])
    )
    json_df = parsed_df.filter(is_converted).select(
        to_json_line(F.col("record"), DOCUMENT_SCHEMAS[kind])
    )
    malformed_df = parsed_df.filter(~is_converted).select(*lines.columns)
    run_concurrently(
        lines.sparkSession,
        partial(json_df.write.text, f"{folder}/{kind}"),
        partial(malformed_df.write.json, f"{folder}/{kind}_malformed"),
    )
    return parsed_df.select("line_id", is_converted.alias("converted"), "record")


def build_conversion_report(results_df: DataFrame, kind: str) -> DataFrame:
    """Return each record's main fields and array sizes in a schema shared by artists and labels."""

    def count_elements(field: str, element: str) -> Column:
        has_field = field in DOCUMENT_SCHEMAS[kind].names
        n_elements = (
            element_count(f"record.{field}.{element}") if has_field else F.lit(0)
        )
        return F.when(F.col("converted"), n_elements).cast("long")

    return flatten_fields(
        results_df,
        line_id="line_id",
        feed=F.lit(f"{kind}_xml"),
        converted="converted",
        id="record.id.val",
        name="record.name.val",
        profile="record.profile.val",
        data_quality="record.data_quality.val",
        parent_id=(
            "record.parentlabel.zid" if kind == "label" else F.lit(None).cast("long")
        ),
        n_groups=count_elements("groups", "name"),
        n_aliases=count_elements("aliases", "name"),
        n_urls=count_elements("urls", "url"),
    )
