"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linernotes.llm.tables import TABLE_SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  spaced \t out\n\nwords \r\n",
    "no\u00a0break\u2003space\x1cand\x85more\x00nul",
    "İSTANBUL \u212aelvin ΟΔΥΣΣΕΥΣ straße e\u0301 \u0301x ﬁn",
    "日本語のテキスト 🦩🎼 emoji 𝒳",
    "it's <|endoftext|> <s> </s> <0x41> 12345",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: object, n_words: int) -> str:
    """Generate random words of one to four syllables, separated by spaces or newlines."""
    rng = random.Random(str(seed))
    syllables = "ka lo mi ra te su en or an il the of ü é".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + rng.choice("         \n") for word in words).rstrip()


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng = random.Random(str(seed))
    words = split_words(text)
    for idx in rng.sample(range(len(words)), n_edits):
        words[idx] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def _to_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with the rows distributed across several partitions."""
    return spark.createDataFrame(_to_arrow_table(rows, schema_ddl)).repartition(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``extra_columns`` and columns whose names collide with the operators' internal ones."""
    internal_columns = "row key keep to phrases outcome record words place rank node digest tile size pos"
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in (*internal_columns.split(), *extra_columns)
        }
    )


def write_corpus(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, schema_ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(rows_by_table.get(name, []), schema_ddl),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_corpus_texts(data_dir: str) -> list[tuple[int, str | None]]:
    arrow_table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*arrow_table.to_pydict().values()))
