"""Streaming sinks: exactly-once append, upsert by key, and deduplicating insert."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from linernotes.streaming.tables import DistinctTable, KeyedTable

# State never expires and would outgrow the heap, so store it in RocksDB on the executors' disks.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config when it starts, so these defaults can be unset afterwards.
    unset_keys = [key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        return (
            writer.option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class AppendStream:
    """A stream that appends its rows to ``<folder>/table``.

    Readers use the file sink's commit log, so a retried micro-batch does not create duplicates.
    """

    rows: DataFrame
    folder: str
    partition_by: Sequence[str] = ()

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an ``interval`` such as ``1 minute``."""
        writer = self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )
        writer = writer.partitionBy(*self.partition_by)
        return _start_query(self.rows.sparkSession, writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return self.rows.sparkSession.read.schema(self.rows.schema).parquet(
            f"{self.folder}/table"
        )


@dataclass(frozen=True)
class UpsertStream:
    """A stream that upserts into ``<folder>/table``, keeping each key's highest row by ``order``."""

    rows: DataFrame
    folder: str
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def table(self) -> KeyedTable:
        spark = self.rows.sparkSession
        schema = self.rows.schema
        return KeyedTable(spark, f"{self.folder}/table", schema, self.keys, self.order)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an ``interval`` such as ``1 minute``."""
        table = self.table
        writer = self.rows.writeStream.foreachBatch(
            lambda batch_df, _: table.upsert(batch_df)
        )
        return _start_query(
            self.rows.sparkSession, writer.outputMode("update"), self.folder, interval
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()


@dataclass(frozen=True)
class InsertDistinctStream:
    """A stream that applies ``derive`` to each batch and inserts new rows into ``<folder>/table``.

    Rows are deduplicated against the table, so the stream itself is stateless. ``derive`` must
    return distinct rows, each with the ``key`` of the input row it came from.
    """

    rows: DataFrame
    folder: str
    derive: Callable[[DataFrame], DataFrame]
    schema: StructType
    key: str

    @property
    def table(self) -> DistinctTable:
        return DistinctTable(
            self.rows.sparkSession, f"{self.folder}/table", self.schema, self.key
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger at an ``interval`` such as ``1 minute``."""
        writer = self.rows.writeStream.foreachBatch(
            lambda batch_df, _: self._insert(batch_df)
        )
        return _start_query(self.rows.sparkSession, writer, self.folder, interval)

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self.table.read()

    def _insert(self, batch_df: DataFrame) -> None:
        self.table.insert(self.derive(batch_df), batch_df.select(self.key).distinct())


Stream = AppendStream | UpsertStream | InsertDistinctStream


def process_available(stream: Stream) -> DataFrame:
    """Process all available data and return the stream's output table."""
    stream.start().awaitTermination()
    return stream.read()
