"""Plans that ingest source files into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.catalog.modeling import label_table
from linernotes.concurrency import run_concurrently_by_key
from linernotes.functions.arrays import element_count
from linernotes.jobs import loading, nested_catalog
from linernotes.jobs.xml_conversion import build_conversion_report, convert_xml
from linernotes.operators.joins import lookup_join
from linernotes.operators.sets import union_all
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import ENTITIES
from linernotes.schemas.nested import DOCUMENT_SCHEMAS
from linernotes.sources.budget import MAX_BAD_DUMP_RECORDS, enforce_bad_record_budget
from linernotes.sources.dumps import parse_dump, read_dump, read_dump_inferred
from linernotes.sources.json_documents import read_nested_json
from linernotes.sources.staged import ARCHIVED_DUMPS
from linernotes.sources.xml_documents import read_nested_xml
from linernotes.storage.scratch import new_scratch_path
from linernotes.storage.warehouse import Warehouse


def ingest_flat_dumps(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the event and work dumps, and report input and loaded counts per file.

    A few malformed lines are expected and are quarantined in ``malformed_lines``. A file with more
    than 100 is rejected as likely corrupt while the others load. Rerunning overwrites the tables.
    """
    inputs = open_inputs(spark, data_dir)
    lines_by_feed = {feed: inputs.lines(feed) for feed in ARCHIVED_DUMPS}
    result = loading.load_dumps(
        lines_by_feed, Warehouse(spark, out).flat_staging.listed()
    )
    return loading.with_file_totals(result.files, result.tables, n_loaded=F.lit(1))


def ingest_nested_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the JSON deliveries and a quality-filtered copy of each, and report counts per file.

    Lines that are truncated or have a type mismatch are quarantined in ``malformed_lines``, never
    partially loaded. A file with more than 10,000 of them is rejected entirely.
    """
    inputs = open_inputs(spark, data_dir)
    staging = Warehouse(spark, out).nested_staging.listed()
    result = loading.load_documents(
        {kind: inputs.lines(f"{kind}_json") for kind in DOCUMENT_SCHEMAS}, staging
    )
    trusted_tables = loading.write_clean_documents(result.tables, staging)
    report = loading.with_file_totals(result.files, result.tables, n_loaded=F.lit(1))
    report = loading.with_file_totals(
        report, trusted_tables, n_clean=F.lit(1), n_urls=element_count("urls.url")
    )
    return report.withColumn("feed", F.concat("feed", F.lit("_json")))


def infer_dump_schema(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stage the event and work dumps using schema inference, and describe the inferred fields.

    Intended for undocumented dumps. Columns are named by type and position, and the counts show
    when a column is inferred as a string only because of a few null markers.
    """
    inputs = open_inputs(spark, data_dir)
    lines_by_feed = {feed: inputs.lines(feed) for feed in ARCHIVED_DUMPS}
    return loading.load_schemaless_dumps(
        lines_by_feed, Warehouse(spark, out).flat_staging
    )


def convert_nested_xml(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert the XML deliveries to JSON files in ``out``, and report each record's status.

    Records lost in conversion cause dangling references downstream, so none is dropped silently:
    each failure has a row with ``converted`` false, and its raw text is saved alongside the JSON.
    """
    inputs = open_inputs(spark, data_dir)
    output_dir = out or new_scratch_path(spark, "converted")
    results = run_concurrently_by_key(
        spark,
        DOCUMENT_SCHEMAS,
        lambda kind: convert_xml(inputs.lines(f"{kind}_xml"), kind, output_dir),
    )
    return union_all(build_conversion_report(results[kind], kind) for kind in results)


def _build_nested(warehouse: Warehouse, data_dir: str) -> DataFrame:
    spark = warehouse.spark
    feed_dirs = run_concurrently_by_key(
        spark, ["artist_json", "label_json"], open_inputs(spark, data_dir).files
    )
    return nested_catalog.build_nested_catalog(
        warehouse, *feed_dirs.values(), in_parts=True
    )


def build_nested_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the nested catalogue from the archived JSON files, and count each table's rows and ids.

    Stages the documents, applies the quality filter and writes seven relational tables. An eighth,
    ``label_final``, holds the labels with repaired parent references.
    """
    return _build_nested(Warehouse(spark, out), data_dir)


def audit_nested_build(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Build the nested catalogue, and return the audit of its eight keys and five foreign keys.

    The audit runs on the written tables before any is published. A duplicate generated ``uuid`` is
    a pipeline bug and fails the build; other findings are data quality issues in the source.
    """
    warehouse = Warehouse(spark, out)
    _build_nested(warehouse, data_dir)
    return warehouse.nested_modeled.table("key_audit")


def read_work_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed rows of the work dump using its declared schema."""
    return read_dump(
        spark, open_inputs(spark, data_dir).files("work"), ENTITIES["work"]
    )


def read_event_dump_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event dump, naming columns by inferred type and position."""
    return read_dump_inferred(spark, open_inputs(spark, data_dir).files("event"))


def read_label_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels from the source JSON files without applying the quality filter."""
    source_dir = open_inputs(spark, data_dir).files("label_json")
    return label_table(read_nested_json(spark, source_dir, DOCUMENT_SCHEMAS["label"]))


def read_label_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels from the source XML files without applying the quality filter."""
    source_dir = open_inputs(spark, data_dir).files("label_xml")
    return label_table(
        read_nested_xml(spark, source_dir, "label", DOCUMENT_SCHEMAS["label"])
    )


def malformed_dump_lines(
    spark: SparkSession, data_dir: str, max_bad: int = MAX_BAD_DUMP_RECORDS
) -> DataFrame:
    """Return each malformed dump line and whether its file would be accepted, without loading."""
    inputs = open_inputs(spark, data_dir)
    parsed_feeds = {
        feed: parse_dump(inputs.lines(feed), ENTITIES[feed]) for feed in ARCHIVED_DUMPS
    }
    validation = enforce_bad_record_budget(parsed_feeds, max_bad)
    file_statuses = validation.files.select("feed", "file_name", "accepted")
    return lookup_join(validation.malformed, file_statuses, ["feed", "file_name"])
