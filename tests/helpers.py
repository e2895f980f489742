"""Shared test utilities."""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from functools import cache
from io import StringIO
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.session import temporary_settings
from linernotes.storage import scratch
from linernotes.storage.filesystem import list_dir
from linernotes.storage.warehouse import Layer

# Make Spark plan small test data like large data on a cluster: disable automatic broadcast joins
# and partition coalescing, and lower the skew detection thresholds.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to an unordered multiset, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the staged tables in ``data_dir`` and return column names and rows."""
    cursor = _get_duckdb_connection(data_dir).execute(sql)
    return [column[0] for column in cursor.description], cursor.fetchall()


def get_sql_dtypes(data_dir: str, sql: str) -> list[tuple[str, str]]:
    """Return a DuckDB query's column names and Spark types, mapping integers to ``bigint``."""
    type_mapping = {"varchar": "string", "timestamp": "timestamp_ntz"}
    type_mapping |= dict.fromkeys(["integer", "hugeint"], "bigint")
    _, columns = run_sql(data_dir, f"DESCRIBE {sql}")
    return [
        (name, type_mapping.get(dtype.lower(), dtype.lower()))
        for name, dtype, *_ in columns
    ]


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression on the ``text`` column and map each input text to its result."""
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", expression).collect())


def create_lines_df(
    spark: SparkSession, texts: Iterable[str], file_name: str = "file"
) -> DataFrame:
    rows = [(line_id, file_name, text) for line_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, raw_line string"
    )


def get_executed_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is final only once the DataFrame has been collected."""
    return rows._jdf.queryExecution().executedPlan().toString()


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        n for _, n in rows.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def count_shuffled_or_stored_rows(build_df: Callable[[], DataFrame]) -> int:
    """Count the rows shuffled or materialized for a result, using each step's final plan."""
    original_write_and_read = scratch.write_and_read
    row_counts = []

    def record_row_counts(rows: DataFrame) -> DataFrame:
        with temporary_settings(rows.sparkSession, CLUSTER_LIKE_CONF):
            step_df = rows.select("*")
            row_counts.append(len(step_df.collect()))
        with redirect_stdout(StringIO()) as plan:
            step_df.explain("formatted")
        row_counts.extend(
            re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
        )
        return rows

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            scratch,
            "write_and_read",
            lambda df, path: original_write_and_read(record_row_counts(df), path),
        )
        record_row_counts(build_df())
    return round(sum(map(float, row_counts)))


def collect_tables(layer: Layer) -> dict[str, Counter]:
    """Collect the rows of every current table in a layer, keyed by table name."""
    table_names = filter(layer.has_table, list_dir(layer.spark, layer.folder))
    return {
        name: Counter(map(repr, layer.table(name).collect())) for name in table_names
    }


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Interrupt the job in the ``with`` block just before it writes ``table``."""
    original_replace = Layer.replace

    def replace_or_interrupt(layer, name, *args):
        if name == table:
            raise InterruptedError(name)
        return original_replace(layer, name, *args)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InterruptedError):
        monkeypatch.setattr(Layer, "replace", replace_or_interrupt)
        yield
