"""Load raw input lines into staging tables."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.catalog.modeling import trusted
from linernotes.catalog.revisions import get_latest_documents
from linernotes.concurrency import run_concurrently_by_key
from linernotes.operators.sets import literal_rows, union_with_source, union_all
from linernotes.schemas.flat import FLAT_TABLES
from linernotes.sources.budget import (
    MAX_BAD_DUMP_RECORDS,
    MAX_BAD_JSON_RECORDS,
    enforce_bad_record_budget,
)
from linernotes.sources.deliveries import FEEDS, Delivery, feed_parser
from linernotes.sources.dumps import (
    InferredField,
    apply_schema,
    infer_schema,
    parse_dump,
)
from linernotes.sources.json_documents import make_document_parser
from linernotes.sources.lines import (
    Paths,
    parse_and_materialize_files,
    parse_and_materialize,
    get_valid_records,
)
from linernotes.storage.scratch import materialize
from linernotes.storage.warehouse import Layer


class LoadResult(NamedTuple):
    """The staging tables by name, each with a ``file_name`` column, and a per-file load report."""

    tables: dict[str, DataFrame]
    files: DataFrame


def _stage_feeds(
    feeds: Mapping[str, DataFrame],
    staging: Layer,
    max_bad: int,
    extract_records: Callable[[DataFrame], DataFrame],
) -> LoadResult:
    """Overwrite each feed's staging table and replace its rows in the layer's two report tables."""
    validation = enforce_bad_record_budget(feeds, max_bad)
    is_loaded = F.col("feed").isin(*feeds)
    outputs = {
        feed: extract_records(lines) for feed, lines in validation.accepted.items()
    }
    reports = {"load_report": validation.files, "malformed_lines": validation.malformed}
    for name, report_df in reports.items():
        other_feed_reports = (
            [staging.table(name).filter(~is_loaded)] if staging.has_table(name) else []
        )
        outputs[name] = union_all([report_df, *other_feed_reports])
    stored = staging.replace_all(outputs)
    return LoadResult(
        {feed: stored[feed] for feed in feeds}, stored["load_report"].filter(is_loaded)
    )


def load_dumps(
    lines: Mapping[str, DataFrame], staging: Layer, max_bad: int = MAX_BAD_DUMP_RECORDS
) -> LoadResult:
    """Parse and stage the dump lines of each flat table using its declared schema."""
    feeds = {table: parse_dump(lines[table], FLAT_TABLES[table]) for table in lines}
    return _stage_feeds(
        feeds, staging, max_bad, lambda parsed: get_valid_records(parsed, "file_name")
    )


def _extract_documents(parsed: DataFrame) -> DataFrame:
    return get_valid_records(parsed, "file_name", F.col("line_id").alias("doc_no"))


def load_documents(
    lines: Mapping[str, DataFrame], staging: Layer, max_bad: int = MAX_BAD_JSON_RECORDS
) -> LoadResult:
    """Stage ``artist`` and ``label`` JSON lines without flattening; ``doc_no`` is the line id."""
    spark = staging.spark
    feeds = run_concurrently_by_key(
        spark,
        lines,
        lambda kind: parse_and_materialize(lines[kind], make_document_parser(kind)),
    )
    return _stage_feeds(feeds, staging, max_bad, _extract_documents)


def load_document_files(
    files: Mapping[str, Paths],
    staging: Layer,
    max_bad: int = MAX_BAD_JSON_RECORDS,
    in_parts: bool = False,
) -> LoadResult:
    """Stage files as in :func:`load_documents`. ``doc_no`` increases in path and line order."""

    def parse_files(kind: str) -> DataFrame:
        return parse_and_materialize_files(
            staging.spark, files[kind], make_document_parser(kind), in_parts
        )

    return _stage_feeds(
        run_concurrently_by_key(staging.spark, files, parse_files),
        staging,
        max_bad,
        _extract_documents,
    )


def ingest_delivery(delivery: Delivery, staging: Layer) -> dict[str, DataFrame]:
    """Return the latest document for each id, keyed by kind, without filtering on data quality.

    No bad-record limit applies: every malformed line is written to ``malformed_delivery_lines``.
    """
    spark = staging.spark
    parsed = run_concurrently_by_key(
        spark,
        delivery,
        lambda feed: parse_and_materialize(delivery[feed], feed_parser(feed)),
    )
    malformed = {
        feed: lines.filter("NOT well_formed").select("file_name", "line_id", "raw_line")
        for feed, lines in parsed.items()
    }
    staging.replace("malformed_delivery_lines", union_with_source(malformed, "feed"))

    def deduplicate_documents(kind: str) -> DataFrame:
        documents = union_all(
            _extract_documents(parsed[feed]) for feed in parsed if FEEDS[feed] == kind
        )
        return materialize(get_latest_documents(documents))

    return run_concurrently_by_key(
        spark, sorted({FEEDS[feed] for feed in delivery}), deduplicate_documents
    )


def write_clean_documents(
    documents: Mapping[str, DataFrame], staging: Layer
) -> dict[str, DataFrame]:
    """Overwrite ``<kind>_clean`` with the nested documents that pass the data quality filter."""
    stored = staging.replace_all(
        {f"{kind}_clean": trusted(documents[kind]) for kind in documents}
    )
    return {kind: stored[f"{kind}_clean"] for kind in documents}


def with_file_totals(
    load_report_df: DataFrame, tables: Mapping[str, DataFrame], **metrics: Column
) -> DataFrame:
    """Sum each metric by feed and source file, and join the totals to the load report."""
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    totals_df = (
        union_with_source(
            {
                feed: df.select("file_name", *metric_columns)
                for feed, df in tables.items()
            },
            "feed",
        )
        .groupBy("feed", "file_name")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    return load_report_df.join(totals_df, ["feed", "file_name"], "left").fillna(
        0, list(metrics)
    )


def load_schemaless_dumps(lines: Mapping[str, DataFrame], staging: Layer) -> DataFrame:
    """Stage dumps as ``<feed>_inferred`` using inferred schemas, and return field statistics."""

    def load_feed(feed: str) -> list[InferredField]:
        schema = infer_schema(lines[feed])
        if schema:
            staging.replace(f"{feed}_inferred", apply_schema(lines[feed], schema))
        return schema

    schemas = run_concurrently_by_key(staging.spark, lines, load_feed)
    return literal_rows(
        staging.spark,
        (
            (feed, field.position, field.name, field.n_filled, field.n_integers)
            for feed, schema in schemas.items()
            for field in schema
        ),
        "feed string, field_no bigint, column_name string, n_filled bigint, n_integers bigint",
    )
