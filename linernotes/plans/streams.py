"""Plans that backfill streaming jobs by replaying staged rows in several micro-batches.

Rerunning a plan with the same ``out`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.inputs import open_inputs
from linernotes.schemas.flat import ENTITIES
from linernotes.storage.warehouse import Warehouse
from linernotes.streaming import jobs
from linernotes.streaming.arrivals import replay_lines
from linernotes.streaming.sinks import process_available


def _stream_dirs(spark: SparkSession, out: str | None, name: str) -> tuple[str, str]:
    """Return a stream's input directory for replayed files and its output directory."""
    output_dir = Warehouse(spark, out).stream_folder(name)
    return f"{output_dir}/arrivals", output_dir


def stream_clean_release(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean releases as they arrive, appending each row to the typed table exactly once."""
    input_dir, output_dir = _stream_dirs(spark, out, "clean_release")
    columns = ENTITIES["release"].modeled_schema.names
    stream_df = open_inputs(spark, data_dir).replay("release", columns, input_dir)
    return process_available(
        jobs.build_cleaning_stream("release", stream_df, output_dir)
    )


def stream_ingest_artist_json(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Append band memberships from incoming artist JSON files and quarantine malformed lines."""
    input_dir, output_dir = _stream_dirs(spark, out, "artist_intake")
    stream_df = replay_lines(
        open_inputs(spark, data_dir).lines("artist_json"), input_dir
    )
    return jobs.get_memberships(
        process_available(jobs.artist_intake(stream_df, output_dir))
    )


def stream_upsert_recordings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert recordings from a stream that may contain late and duplicate rows.

    The most recently updated version is kept regardless of arrival time, so the result does not
    depend on file order.
    """
    input_dir, output_dir = _stream_dirs(spark, out, "current_recordings")
    columns = [*ENTITIES["recording"].modeled_schema.names, "last_up"]
    stream_df = open_inputs(spark, data_dir).replay("recording", columns, input_dir)
    return process_available(jobs.current_recordings(stream_df, output_dir))


def stream_artist_recording_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a running count of distinct recordings per artist.

    Duplicates may be years apart, so every (artist, recording) pair is retained for deduplication.
    Placeholder artists are excluded.
    """
    inputs = open_inputs(spark, data_dir)
    input_dir, output_dir = _stream_dirs(spark, out, "recording_counts")
    stream_df = inputs.replay("recording", ["rec_id", "artist_id"], input_dir)
    counts_df = process_available(jobs.recording_counts(stream_df, output_dir))
    return (
        inputs.typed("artist")
        .select("artist_id", "artist_name")
        .join(counts_df, "artist_id")
    )


def stream_shared_urls(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join incoming flat URLs to nested artist and label documents, emitting each match once."""
    inputs = open_inputs(spark, data_dir)
    input_dir, output_dir = _stream_dirs(spark, out, "url_links")
    stream_df = inputs.replay("url", ["url_id", "link"], input_dir)
    return process_available(
        jobs.url_links(
            stream_df, inputs.trusted("artist"), inputs.trusted("label"), output_dir
        )
    )
