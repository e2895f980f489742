"""Cast staged strings to typed columns. Each cleaner is one projection and supports streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from linernotes.functions import cells
from linernotes.operators.sets import union_with_source
from linernotes.session import reuse_expression


def _columns_of_type(schema: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in schema if field.dataType == data_type]


def _string_columns_to_cast(
    staged: DataFrame, schema: StructType, data_type: DataType
) -> list[str]:
    string_cols = _columns_of_type(staged.schema, StringType())
    return [name for name in _columns_of_type(schema, data_type) if name in string_cols]


@reuse_expression
def _cast_string_column(name: str, data_type: DataType, strict: bool = False) -> Column:
    """Parse a string column into its typed value."""
    raw = F.col(name)
    match data_type:
        case LongType():
            value = (
                cells.strict_integer(raw, name) if strict else cells.safe_integer(raw)
            )
        case BooleanType():
            value = cells.flag(raw)
        case _:
            value = cells.null_if_token(raw)
    return value.alias(name)


def project_model(staged: DataFrame, schema: StructType) -> DataFrame:
    """Select only the columns in ``schema``, leaving their values unchanged."""
    return staged.select(*schema.names)


def nullify_sentinel(df: DataFrame, token: str = cells.NULL_TOKEN) -> DataFrame:
    """Replace string values that exactly match ``token`` with null."""
    string_cols = _columns_of_type(df.schema, StringType())
    return df.withColumns(
        {name: cells.null_if_token(F.col(name), token) for name in string_cols}
    )


def normalize_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Expand ``t`` and ``f`` flags in the given columns only; elsewhere they may be titles."""
    replacements = dict([cells.TRUE_TOKENS, cells.FALSE_TOKENS])
    return df.replace(replacements, subset=list(columns))


def cast_integers(
    df: DataFrame, columns: Sequence[str], strict: bool = False
) -> DataFrame:
    """Cast string columns to integers. Invalid values become null, or raise if ``strict``."""
    return df.withColumns(
        {name: _cast_string_column(name, LongType(), strict) for name in columns}
    )


def cast_booleans(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to booleans."""
    return df.withColumns(
        {name: _cast_string_column(name, BooleanType()) for name in columns}
    )


def clean(staged: DataFrame, schema: StructType, strict: bool = False) -> DataFrame:
    """Select and cast the columns of ``schema``, returning one typed row per staged row."""
    string_cols = _columns_of_type(staged.schema, StringType())

    def cast_field(field: StructField) -> Column:
        if field.name in string_cols:
            return _cast_string_column(field.name, field.dataType, strict)
        return F.col(field.name).cast(field.dataType)

    return staged.select(*map(cast_field, schema))


def cleaning_stages(staged: DataFrame, schema: StructType) -> dict[str, DataFrame]:
    """Return each cleaning stage: projected input, sentinels and flags replaced, and types cast."""
    projected = project_model(staged, schema)
    flag_cols = _string_columns_to_cast(staged, schema, BooleanType())
    replaced = normalize_flags(nullify_sentinel(projected), flag_cols)
    return {"input": projected, "replaced": replaced, "cast": clean(replaced, schema)}


def _rejected_cells(staged: DataFrame, schema: StructType) -> DataFrame:
    """Return ``(id, column_name, bad_text)`` for each value that fails its integer cast."""
    integer_cols = _string_columns_to_cast(staged, schema, LongType())
    keyed = staged.select(F.col(schema.names[0]).alias("id"), *integer_cols)
    if not integer_cols:
        return keyed.limit(0).withColumns(
            {"column_name": F.lit(""), "bad_text": F.lit("")}
        )
    unpivoted = keyed.unpivot("id", integer_cols, "column_name", "bad_text")
    return unpivoted.filter(cells.is_unreadable_integer(F.col("bad_text")))


def find_cast_rejects(tables: Mapping[str, tuple[DataFrame, StructType]]) -> DataFrame:
    """Return each distinct value that would fail strict cleaning, with its row count and min id."""
    rejected = {name: _rejected_cells(*table) for name, table in tables.items()}
    return (
        union_with_source(rejected, "table_name")
        .groupBy("table_name", "column_name", "bad_text")
        .agg(F.count("*").alias("n_rows"), F.min("id").alias("first_id"))
    )
