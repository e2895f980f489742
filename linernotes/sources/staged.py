"""Readers for the staged tables in a data directory, each stored as ``<name>.parquet``.

``flat_<entity>``, ``flat_lookup`` and ``nested_<kind>`` are loaded but not cleaned.
``source_lines`` archives the files that are not loaded yet, one row per line. All tables are read
with explicit schemas, so opening one does not trigger a Spark job.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linernotes.operators.cleaning import clean
from linernotes.schemas import nested
from linernotes.schemas.flat import LOOKUP_TABLES, ENTITIES, FLAT_TABLES
from linernotes.sources.dumps import parse_dump_records, parse_dump
from linernotes.sources.lines import get_valid_records

# These two flat entities exist only as archived dump lines; the others have staged tables.
ARCHIVED_DUMPS = ("event", "work")
STAGED_ENTITIES = tuple(name for name in ENTITIES if name not in ARCHIVED_DUMPS)

TABLE_SCHEMAS = {
    **{f"flat_{name}": ENTITIES[name].staged_schema for name in STAGED_ENTITIES},
    **{
        f"nested_{kind}": nested.staged_schema(kind) for kind in nested.DOCUMENT_SCHEMAS
    },
    "flat_lookup": StructType(
        [StructField("list_name", StringType()), *LOOKUP_TABLES["script"].staged_schema]
    ),
    "source_lines": StructType()
    .add("line_id", "long")
    .add("feed", "string")
    .add("file_name", "string")
    .add("raw_line", "string"),
}


def clean_with_staged_column(
    staged_df: DataFrame, entity: str, column: str
) -> DataFrame:
    """Clean an entity's rows, retaining one staged column that is not in the modeled schema."""
    return clean(
        staged_df, ENTITIES[entity].modeled_schema.add(staged_df.schema[column])
    )


@dataclass(frozen=True)
class StagedData:
    """Reader for the staged flat and nested catalogs in ``folder``."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def lines(self, feed: str) -> DataFrame:
        """Return the archived lines of one feed; ``line_id`` gives their delivery order."""
        return self._read("source_lines").filter(F.col("feed") == feed).drop("feed")

    def raw(self, table: str) -> DataFrame:
        """Return the raw rows of a flat entity or lookup table."""
        if table in LOOKUP_TABLES:
            return (
                self._read("flat_lookup")
                .filter(F.col("list_name") == table)
                .drop("list_name")
            )
        if table in ARCHIVED_DUMPS:
            return parse_dump_records(self.lines(table), FLAT_TABLES[table])
        return self._read(f"flat_{table}")

    def typed(self, table: str) -> DataFrame:
        """Return the cleaned rows of a flat entity or lookup table. Unused columns are pruned."""
        return clean(self.raw(table), FLAT_TABLES[table].modeled_schema)

    def versions(self, entity: str) -> DataFrame:
        """Return an entity's cleaned rows with ``last_up``, or ``line_id`` if it is archived."""
        if entity in ARCHIVED_DUMPS:
            parsed_df = parse_dump(self.lines(entity), ENTITIES[entity])
            return clean_with_staged_column(
                get_valid_records(parsed_df, "line_id"), entity, "line_id"
            )
        return clean_with_staged_column(self.raw(entity), entity, "last_up")

    def documents(self, kind: str) -> DataFrame:
        """Return all nested ``artist`` or ``label`` documents, regardless of data quality."""
        return self._read(f"nested_{kind}")
