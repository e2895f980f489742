"""Column completeness profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from linernotes.functions.arrays import has_elements


def _is_populated(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            first_field = data_type.fields[0]
            return _is_populated(value[first_field.name], first_field.dataType)
        case ArrayType():
            return has_elements(value)
        case StringType():
            return value != ""
    return value.isNotNull()


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_rows, n_filled, filled_share)`` for every column in a single scan.

    Nulls, empty strings and empty arrays count as missing. Structs are checked on their first field.
    """
    profiles = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(_is_populated(F.col(field.name), field.dataType)).alias(
                "n_filled"
            ),
        )
        for field in df.schema
    ]
    return (
        df.agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("filled_share", F.try_divide("n_filled", "n_rows"))
    )
