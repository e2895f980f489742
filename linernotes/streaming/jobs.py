"""Streaming job definitions. Each takes an input stream and an output directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.catalog.reconciliation import url_listings
from linernotes.functions.arrays import has_elements
from linernotes.operators.cleaning import clean
from linernotes.operators.joins import fanout_join
from linernotes.operators.nesting import flatten_fields
from linernotes.schemas.flat import ENTITIES, NO_ARTIST, UNKNOWN_ARTIST
from linernotes.schemas.nested import INCORRECT_QUALITY, DOCUMENT_SCHEMAS
from linernotes.sources.json_documents import parse_json
from linernotes.storage.scratch import write_and_read
from linernotes.storage.series import VersionedDirectory
from linernotes.streaming.sinks import AppendStream, InsertDistinctStream, UpsertStream


def build_cleaning_stream(
    entity: str, staged_df: DataFrame, folder: str
) -> AppendStream:
    """Build a stream that cleans and appends every incoming row of a flat entity."""
    return AppendStream(clean(staged_df, ENTITIES[entity].modeled_schema), folder)


def artist_intake(lines_df: DataFrame, folder: str) -> AppendStream:
    """Build a stream that appends trusted artists' band memberships and quarantines malformed lines.

    Both outputs are partitions of one sink, so each line is parsed once and they commit together.
    Read them separately with :func:`get_memberships` and :func:`get_quarantined_lines`.
    """
    is_well_formed = F.col("well_formed")
    is_member = has_elements("record.groups.name")
    is_trusted = ~F.col("record.data_quality.val").eqNullSafe(INCORRECT_QUALITY)
    exploded_df = (
        parse_json(lines_df, DOCUMENT_SCHEMAS["artist"])
        .filter(~is_well_formed | (is_member & is_trusted))
        .withColumn("record", F.when(is_well_formed, F.col("record")))
        .withColumn("band", F.explode_outer("record.groups.name"))
    )
    output_df = flatten_fields(
        exploded_df,
        id="record.id.val",
        band_id="band.zid",
        band_name="band.val",
        name="record.realname.val",
        file_name="file_name",
        raw_line=F.when(~is_well_formed, F.col("raw_line")),
        destination=F.when(is_well_formed, "memberships").otherwise("quarantine"),
    )
    return AppendStream(output_df, folder, partition_by=["destination"])


def get_memberships(intake_df: DataFrame) -> DataFrame:
    """Return ``(id, band_id, band_name, name)`` from :func:`artist_intake` output."""
    memberships_df = intake_df.filter(F.col("destination") == "memberships")
    return memberships_df.select("id", "band_id", "band_name", "name")


def get_quarantined_lines(intake_df: DataFrame) -> DataFrame:
    """Return ``(file_name, raw_line)`` from :func:`artist_intake` output."""
    return intake_df.filter(F.col("destination") == "quarantine").select(
        "file_name", "raw_line"
    )


def current_recordings(staged_df: DataFrame, folder: str) -> UpsertStream:
    """Build a stream that upserts the latest version of each recording.

    Ties are broken by column values, so the result does not depend on arrival order.
    """
    table = ENTITIES["recording"]
    schema = StructType([*table.modeled_schema, table.staged_schema["last_up"]])
    order_columns = ["last_up", "artist_id", "length", "rec_name", "comment"]
    return UpsertStream(clean(staged_df, schema), folder, ["rec_id"], order_columns)


def recording_counts(staged_df: DataFrame, folder: str) -> UpsertStream:
    """Build a stream that counts distinct recordings per artist, excluding placeholder artists.

    Deduplication state is keyed by artist and recording to avoid skew from prolific artists.
    Counts only increase, so the highest count is the current one.
    """
    counts_df = (
        staged_df.select("artist_id", "rec_id")
        .filter(~F.col("artist_id").isin(UNKNOWN_ARTIST, NO_ARTIST))
        .dropDuplicates()
        .groupBy("artist_id")
        .agg(F.count("*").alias("num_recs"))
    )
    return UpsertStream(counts_df, folder, ["artist_id"], ["num_recs"])


def url_links(
    staged_df: DataFrame, artists_df: DataFrame, labels_df: DataFrame, folder: str
) -> InsertDistinctStream:
    """Build a stream of distinct links between incoming URLs and trusted documents that list them.

    Documents are unnested once per start rather than per micro-batch. Each batch joins them as a
    static table, so the matches for a skewed URL can be distributed across all tasks.
    """
    nested_urls_df = url_listings(artists_df, labels_df).dropna(subset="url").distinct()
    lookup_versions = VersionedDirectory(staged_df.sparkSession, f"{folder}/owners")
    url_lookup_df = write_and_read(nested_urls_df, lookup_versions.new_folder())
    incoming_df = clean(staged_df, ENTITIES["url"].modeled_schema).toDF(
        "flat_id", "url"
    )

    def join_urls(batch_df: DataFrame) -> DataFrame:
        links_df = fanout_join(
            batch_df.dropna(subset="url").distinct(), url_lookup_df, ["url"]
        )
        return links_df.select("url", "flat_id", "nested_id", "url_type")

    schema = StructType.fromDDL(
        "url string, flat_id bigint, nested_id bigint, url_type string"
    )
    return InsertDistinctStream(incoming_df, folder, join_urls, schema, "flat_id")
