"""Read-only plans that audit keys, referential integrity and completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.catalog import audits, quality
from linernotes.operators import integrity
from linernotes.operators.integrity import ForeignKey
from linernotes.operators.profiling import profile_completeness
from linernotes.operators.sets import union_with_source
from linernotes.operators.sketches import estimate_cardinality
from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import DATED_ENTITIES, ENTITIES, FLAT_TABLES
from linernotes.schemas.nested import DOCUMENT_SCHEMAS

# Entities with overlapping loads, which may contain duplicate ids.
_REDELIVERED_TABLES = ("recording", "release", "url", "event", "work")

_SCREENED_COLUMNS = {
    "recording": ["rec_id", "artist_id"],
    "release": ["rel_id", "artist_id", "rel_group", "barcode"],
    "release_group": ["rel_gr_id", "artist_id"],
    "url": ["url_id", "link"],
}


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows in each of the twenty flat and two nested tables."""
    inputs = open_inputs(spark, data_dir)
    flat_tables = {name: inputs.raw(name) for name in FLAT_TABLES}
    nested_tables = {
        f"nested_{kind}": inputs.documents(kind) for kind in DOCUMENT_SCHEMAS
    }
    return integrity.audit_row_counts(flat_tables | nested_tables)


def audit_flat_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged flat entity's id is a valid primary key, and count duplicate ids.

    The dumps do not enforce key constraints, and overlapping loads duplicate rows. Run this before
    using an id as a join key.
    """
    return audits.flat_primary_keys(open_inputs(spark, data_dir).raw, ENTITIES)


def audit_flat_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the seventeen relationships of the flat catalogue.

    They are counted separately because a null reference is only unknown, while an orphan points to
    a missing parent row.
    """
    return audits.flat_foreign_keys(open_inputs(spark, data_dir).typed)


def audit_nested_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the natural keys of the tables modeled from nested documents.

    Unnesting duplicates ids and URLs, which is why most of these tables get a surrogate key.
    """
    return audits.nested_primary_keys(open_inputs(spark, data_dir).modeled)


def audit_nested_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the modeled nested tables, before any repair.

    Orphaned ``label.par_id`` values are handled by ``repair_label_parents``.
    """
    return audits.nested_foreign_keys(open_inputs(spark, data_dir).modeled)


def unused_lookup_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unused codes in the nine lookup tables referenced by a foreign key.

    This is the reverse of the foreign key audit. A common code here suggests a misparsed column.
    """
    return audits.find_unused_codes(open_inputs(spark, data_dir).typed)


def audit_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether barcode is a candidate key for releases."""
    return integrity.audit_key(open_inputs(spark, data_dir).typed("release"), "barcode")


def audit_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether artist and band form a valid composite key for memberships."""
    return integrity.audit_key(
        open_inputs(spark, data_dir).modeled("artist"), "id", "band_id"
    )


def audit_end_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned references to the area where an artist's career ended."""
    inputs = open_inputs(spark, data_dir)
    tables = {name: inputs.typed(name) for name in ("artist", "area")}
    foreign_key = ForeignKey("artist", "end_area_id", "area", "area_id")
    return integrity.audit_foreign_keys(tables, [foreign_key])


def unused_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the script (writing system) codes that no release references."""
    inputs = open_inputs(spark, data_dir)
    tables = {name: inputs.typed(name) for name in ("release", "script")}
    foreign_key = ForeignKey("release", "script", "script", "code")
    return integrity.unused_parent_values(tables, [foreign_key]).select(
        F.col("value").alias("code")
    )


def repeated_artist_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate URLs that prevent URL from being a key of the artist URL table.

    ``n_artists`` above one means that several artists share the URL. Otherwise it is duplicated
    because its artist plays in several bands or was loaded more than once.
    """
    return quality.find_duplicate_urls(
        open_inputs(spark, data_dir).modeled("artist_url")
    )


def repeated_flat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that fail the primary key audit, and whether their rows differ.

    One version means exact duplicates, so any copy can be kept. More need conflict resolution.
    """
    inputs = open_inputs(spark, data_dir)
    duplicates = {
        name: quality.find_duplicate_ids(inputs.typed(name), ENTITIES[name].key)
        for name in _REDELIVERED_TABLES
    }
    return union_with_source(duplicates, "table_name")


def duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studios and venues duplicated under a new id, each with the id to merge it into.

    They pass the primary key audit, but inflate every count and pairing of places.
    """
    return quality.find_duplicate_places(open_inputs(spark, data_dir).typed("place"))


def audit_dates(spark: SparkSession, data_dir: str, pivot: int = 20) -> DataFrame:
    """Count each entity's dates by validation status.

    Dates that are null in ``assemble_dates`` are ``missing``, ``partial`` or ``impossible``.
    Dates that can be assembled are ``before_begin``, ``century_restored`` or ``sound``.
    """
    inputs = open_inputs(spark, data_dir)
    return quality.summarize_date_quality(
        {name: inputs.typed(name) for name in DATED_ENTITIES}, pivot
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the column completeness of artists and labels in each catalogue.

    Shows which catalogue is the better source for a field. Nulls, empty strings and empty arrays
    count as missing.
    """
    inputs = open_inputs(spark, data_dir)
    flat_tables = {f"flat_{kind}": inputs.typed(kind) for kind in DOCUMENT_SCHEMAS}
    nested_tables = {
        f"nested_{kind}": inputs.trusted(kind).drop("doc_no")
        for kind in DOCUMENT_SCHEMAS
    }
    return union_with_source(
        {
            name: profile_completeness(df)
            for name, df in (flat_tables | nested_tables).items()
        },
        "table_name",
    )


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the large tables' key columns.

    A quick check before the exact audit: it scans once and shuffles only fixed-size sketches.
    """
    inputs = open_inputs(spark, data_dir)
    estimates = {
        name: estimate_cardinality(inputs.typed(name), columns)
        for name, columns in _SCREENED_COLUMNS.items()
    }
    return union_with_source(estimates, "table_name")
