"""Plans that clean the flat catalogue and cast it to typed tables.

The dumps encode null as a backslash followed by ``N``, which turns even numeric columns into
strings. Each ``clean_*`` plan replaces that sentinel with null, casts integers and flags,
overwrites one typed table, validates its key and returns the written rows. No rows are dropped. An
invalid integer becomes null or, with ``strict``, fails the job before it writes. ``snapshots`` also
writes each stage as text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.catalog import enrichment
from linernotes.jobs.cleaning import clean_table, model_code_lists, clean_table_sample
from linernotes.operators import cleaning
from linernotes.operators.sets import union_with_source
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import (
    LOOKUP_TABLES,
    DATE_PARTS,
    DATED_ENTITIES,
    ENTITIES,
    LANGUAGE,
    LANGUAGE_COLUMN_NAMES,
)
from linernotes.sources.staged import STAGED_ENTITIES
from linernotes.storage.warehouse import Warehouse


def _clean(
    name: str,
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    strict: bool,
    snapshots: bool,
) -> DataFrame:
    staged_df = open_inputs(spark, data_dir).raw(name)
    return clean_table(
        Warehouse(spark, out), name, staged_df, ENTITIES[name], strict, snapshots
    ).rows


def clean_area(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the area table (countries, cities and other areas)."""
    return _clean("area", spark, data_dir, out, strict, snapshots)


def clean_artist(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the artist table (people and bands)."""
    return _clean("artist", spark, data_dir, out, strict, snapshots)


def clean_event(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the event table (concerts) from all well-formed lines of its dump."""
    return _clean("event", spark, data_dir, out, strict, snapshots)


def clean_label(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the record label table."""
    return _clean("label", spark, data_dir, out, strict, snapshots)


def clean_language(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write languages as ``typed_language``; short names like ``nan`` remain strings."""
    staged_df = (
        open_inputs(spark, data_dir)
        .raw("language")
        .withColumnsRenamed(LANGUAGE_COLUMN_NAMES)
    )
    warehouse = Warehouse(spark, out)
    return clean_table(
        warehouse, "typed_language", staged_df, LANGUAGE, strict, snapshots
    ).rows


def clean_place(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the place table (studios and venues)."""
    return _clean("place", spark, data_dir, out, strict, snapshots)


def clean_recording(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=True,
) -> DataFrame:
    """Clean and write the recording table, with a snapshot of each stage by default."""
    return _clean("recording", spark, data_dir, out, strict, snapshots)


def clean_release(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the release table; barcodes remain strings to preserve leading zeros."""
    return _clean("release", spark, data_dir, out, strict, snapshots)


def clean_release_group(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the release group table (albums, singles and others)."""
    return _clean("release_group", spark, data_dir, out, strict, snapshots)


def clean_url(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the URL table."""
    return _clean("url", spark, data_dir, out, strict, snapshots)


def clean_work(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    strict=False,
    snapshots=False,
) -> DataFrame:
    """Clean and write the work table (compositions) from all well-formed lines of its dump."""
    return _clean("work", spark, data_dir, out, strict, snapshots)


def trial_clean_area(
    spark: SparkSession, data_dir: str, out: str | None = None, n_rows: int = 500
) -> DataFrame:
    """Run the area job on a sample, and count the output's rows, ids and unknown types.

    A cheap smoke test before a full run. It writes ``area_trial`` and a snapshot of each stage, and
    does not modify ``area``.
    """
    inputs = open_inputs(spark, data_dir)
    result = clean_table_sample(
        Warehouse(spark, out), "area", inputs.raw("area"), ENTITIES["area"], n_rows
    )
    joined_df = result.rows.join(
        inputs.typed("area_type"), F.col("area_type") == F.col("code"), "left"
    )
    return joined_df.agg(
        F.count("*").alias("n_rows"),
        F.lit(result.n_ids).cast("long").alias("n_ids"),
        F.count_if(F.isnull("code")).alias("n_untyped"),
    )


def strict_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every value in the staged entities that would fail a strict cleaning run.

    Non-strict cleaning converts these values to null. This reports each one with its count and an
    example id.
    """
    inputs = open_inputs(spark, data_dir)
    return cleaning.find_cast_rejects(
        {
            name: (inputs.raw(name), ENTITIES[name].modeled_schema)
            for name in STAGED_ENTITIES
        }
    )


def model_lookups(
    spark: SparkSession, data_dir: str, out: str | None = None, replace: bool = False
) -> DataFrame:
    """Write the ten lookup tables, uncleaned, with only their modeled columns; return their union.

    Every report resolves codes through these tables, so existing ones are only overwritten with
    ``replace``.
    """
    inputs = open_inputs(spark, data_dir)
    staged_tables = {name: inputs.raw(name) for name in LOOKUP_TABLES}
    modeled_tables = model_code_lists(
        staged_tables, Warehouse(spark, out).flat_modeled.listed(), replace
    )

    def align_schema(df: DataFrame) -> DataFrame:
        columns = ["code", "name", "short_name", "script_code", "comment"]
        return df.select(
            *(c if c in df.columns else F.lit(None).alias(c) for c in columns)
        )

    return union_with_source(
        {name: align_schema(df) for name, df in modeled_tables.items()}, "list_name"
    )


def assemble_dates(spark: SparkSession, data_dir: str, pivot: int = 20) -> DataFrame:
    """Build the begin and end dates of every dated row; two-digit years up to ``pivot`` are 20xx.

    The dumps store year, month and day in separate columns, and some years lack a century.
    Incomplete or invalid dates become null.
    """
    inputs = open_inputs(spark, data_dir)
    parts_by_entity = {
        name: inputs.typed(name).select(
            F.col(ENTITIES[name].key).alias("entity_id"), *DATE_PARTS
        )
        for name in DATED_ENTITIES
    }
    return enrichment.with_dates(
        union_with_source(parts_by_entity, "entity"), pivot
    ).drop(*DATE_PARTS)


def split_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each place's latitude and longitude; both are null if malformed or out of range."""
    places = enrichment.with_coordinates(open_inputs(spark, data_dir).typed("place"))
    return places.select("place_id", "latitude", "longitude")


def parse_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's start time as a string and in seconds since midnight."""
    events = enrichment.with_start_seconds(open_inputs(spark, data_dir).typed("event"))
    return events.select("event_id", "start_time", "start_seconds")


def labels_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the modeled columns of the staged labels (label cleaning step 1)."""
    staged_df = open_inputs(spark, data_dir).raw("label")
    return cleaning.project_model(staged_df, ENTITIES["label"].modeled_schema)


def labels_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null sentinels with nulls (label cleaning step 2)."""
    return cleaning.nullify_sentinel(labels_projected(spark, data_dir))


def labels_with_spelled_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the ``ended`` flag to its unabbreviated form (label cleaning step 3)."""
    return cleaning.normalize_flags(labels_with_nulls(spark, data_dir), ["ended"])


def labels_with_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ``ended`` to a boolean (label cleaning step 4)."""
    return cleaning.cast_booleans(labels_with_spelled_flags(spark, data_dir), ["ended"])


def labels_with_integer_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the code, type and area columns to integers (label cleaning step 5)."""
    integer_columns = ["label_code", "label_type", "label_area_id"]
    return cleaning.cast_integers(
        labels_with_booleans(spark, data_dir), integer_columns
    )
