"""Streaming output matches the batch result across micro-batch splits, restarts and replays."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.plans import streams
from linernotes.plans.modeling import drop_incorrect_documents
from linernotes.plans.plain_sql import plain_sql
from linernotes.sources.staged import StagedData
from linernotes.streaming import jobs
from linernotes.streaming.arrivals import replay_rows, replay_table
from linernotes.streaming.sinks import process_available
from linernotes.streaming.tables import DistinctTable, KeyedTable
from linernotes.streaming.watchers import build_stream
from tests.helpers import to_multiset, run_sql

DISTINCT_RECORDINGS_SQL = """
    SELECT artist_id, count(DISTINCT rec_id) FROM flat_recording
    WHERE artist_id NOT IN (97546, 105725) GROUP BY artist_id
"""


def delete_last_checkpoint_commit(stream):
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commits_dir = Path(stream.folder.removeprefix("file:"), "progress", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def ingest_with_crash_and_restart(df, input_dir, file_format, stream_factory):
    """Ingest the second half of the rows, simulate a crash, then restart with the first half."""
    spark, rows = df.sparkSession, df.collect()
    for batch in (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
        spark.createDataFrame(batch, df.schema).write.save(
            input_dir, file_format, "append"
        )
        stream = stream_factory()
        result_df = process_available(stream)
        assert not result_df.isEmpty()
        delete_last_checkpoint_commit(stream)
    return result_df


@pytest.mark.parametrize(
    ("job", "entity", "sql"),
    [
        ("clean_release", "release", plain_sql("clean_release")),
        ("current_recordings", "recording", plain_sql("stream_upsert_recordings")),
        ("recording_counts", "recording", DISTINCT_RECORDINGS_SQL),
        ("url_links", "url", plain_sql("shared_urls")),
    ],
    ids=["append", "upsert", "counts", "links"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, warehouse, tmp_path, job, entity, sql
):
    drop_incorrect_documents(spark, awkward_dir, warehouse.root)
    raw_df = StagedData(spark, awkward_dir).raw(entity)
    input_dir = str(tmp_path)
    result_df = ingest_with_crash_and_restart(
        raw_df, input_dir, "parquet", lambda: build_stream(warehouse, job, input_dir)
    )
    assert to_multiset(result_df) == to_multiset(run_sql(awkward_dir, sql)[1])


def test_memberships_and_quarantine_survive_restart(
    spark, awkward_dir, warehouse, tmp_path
):
    lines_df = StagedData(spark, awkward_dir).lines("artist_json").select("raw_line")
    input_dir = str(tmp_path)
    intake_df = ingest_with_crash_and_restart(
        lines_df,
        input_dir,
        "text",
        lambda: build_stream(warehouse, "artist_intake", input_dir),
    )
    _, expected = run_sql(awkward_dir, plain_sql("stream_ingest_artist_json"))
    assert to_multiset(jobs.get_memberships(intake_df)) == to_multiset(expected)
    assert jobs.get_quarantined_lines(intake_df).count() == 8


def test_ingests_late_file_with_old_modification_time(spark, warehouse, tmp_path):
    urls_df = spark.range(2).selectExpr("id AS url_id", "'a' AS link")
    urls_df.filter("url_id = 0").write.parquet(str(tmp_path), "append")
    process_available(build_stream(warehouse, "clean_url", str(tmp_path)))
    existing_files = set(tmp_path.iterdir())
    one_year_ago = time.time() - 365 * 86_400
    urls_df.filter("url_id = 1").write.parquet(str(tmp_path), "append")
    for late_file in set(tmp_path.iterdir()) - existing_files:
        os.utime(late_file, (one_year_ago, one_year_ago))
    assert to_multiset(
        process_available(build_stream(warehouse, "clean_url", str(tmp_path)))
    ) == to_multiset(urls_df)


def test_replay_produces_multiple_micro_batches(spark, awkward_dir, tmp_path):
    source = replay_rows(
        StagedData(spark, awkward_dir).raw("url"), str(tmp_path / "inbox")
    )
    query = jobs.build_cleaning_stream("url", source, str(tmp_path)).start()
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [30, 30, 30]


def test_replays_multi_file_table_without_copying(spark, awkward_dir, tmp_path):
    raw_df = StagedData(spark, awkward_dir).raw("url")
    table_path = str(tmp_path / "stored")
    raw_df.repartition(6).write.parquet(table_path)
    source = replay_table(spark, table_path, raw_df.schema, str(tmp_path / "inbox"))
    stream = jobs.build_cleaning_stream("url", source, str(tmp_path))
    query = stream.start()
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert to_multiset(stream.read()) == to_multiset(
        StagedData(spark, awkward_dir).typed("url")
    )
    assert not (tmp_path / "inbox").exists()


def test_replay_rewrites_input_after_incomplete_write(spark, awkward_dir, tmp_path):
    raw_df = StagedData(spark, awkward_dir).raw("url")
    incomplete_dir = tmp_path / "inbox" / "v00000001"
    raw_df.limit(7).write.parquet(str(incomplete_dir))
    (incomplete_dir / "_SUCCESS").unlink()
    source = replay_rows(raw_df, str(tmp_path / "inbox"))
    assert (
        process_available(
            jobs.build_cleaning_stream("url", source, str(tmp_path))
        ).count()
        == raw_df.count()
    )


def test_completed_backfill_is_idempotent(spark, awkward_dir, warehouse):
    first_result = to_multiset(
        streams.stream_clean_release(spark, awkward_dir, warehouse.root)
    )
    assert (
        to_multiset(streams.stream_clean_release(spark, awkward_dir, warehouse.root))
        == first_result
    )


def test_upserts_defer_compaction_until_threshold(spark, tmp_path):
    def make_batch(n_rows, version):
        id_col = F.col("id")
        return spark.range(n_rows).withColumns(
            {"version": version, "data": F.hash(id_col)}
        )

    def list_dir_suffixes():
        return [path.name.partition("-")[2] for path in sorted(tmp_path.iterdir())]

    schema = StructType.fromDDL("id bigint, version int, data int")
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], ["version"])
    assert table.read().isEmpty()
    table.upsert(make_batch(20_000, F.lit(1)))
    with pytest.raises(PySparkException):
        table.upsert(make_batch(5, F.raise_error("stopped").cast("int")))
    for version in (2, 2, 0):
        table.upsert(make_batch(5, F.lit(version)))
    assert list_dir_suffixes().count("base") == 1
    assert to_multiset(table.read().groupBy("version").count()) == to_multiset(
        [(1, 19_995), (2, 5)]
    )
    table.upsert(make_batch(10_000, F.lit(1)))
    assert list_dir_suffixes()[-1] == "base"
    assert to_multiset(table.read().groupBy("version").count()) == to_multiset(
        [(1, 19_995), (2, 5)]
    )


def test_insert_deduplicates_and_ignores_uncommitted_writes(spark, tmp_path):
    schema = StructType.fromDDL("url string, owner bigint")
    table = DistinctTable(spark, str(tmp_path), schema)
    links = [("a", 1), ("a", None), ("b", None), ("c", 2)]
    table.insert(spark.createDataFrame(links[:2], schema))
    table.insert(spark.createDataFrame(links[1:3], schema))
    (tmp_path / "v00000002-changes" / "_SUCCESS").unlink()
    assert to_multiset(table.read()) == to_multiset(links[:2])
    for _ in range(5):
        table.insert(spark.createDataFrame(links, schema))
        assert to_multiset(table.read()) == to_multiset(links)
    assert len(list(tmp_path.glob("*-base"))) == 2
