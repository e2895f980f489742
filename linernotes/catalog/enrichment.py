"""Derive typed columns from the date parts and text fields of the flat tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.geo import parse_point
from linernotes.functions.temporal import (
    date_from_parts,
    seconds_since_midnight,
    expand_two_digit_year,
)


def with_dates(df: DataFrame, pivot: int | None = None) -> DataFrame:
    """Add ``begin_date`` and ``end_date``, expanding two-digit years if ``pivot`` is given."""
    for prefix in ("begin", "end"):
        year, month, day = (
            F.col(f"{prefix}_{part}") for part in ("year", "month", "day")
        )
        full_year = year if pivot is None else expand_two_digit_year(year, pivot)
        df = df.withColumn(f"{prefix}_date", date_from_parts(full_year, month, day))
    return df


def with_coordinates(place: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``; both are null if either is invalid."""
    point = parse_point(F.col("coordinates"))
    return place.withColumns(
        {"latitude": point["latitude"], "longitude": point["longitude"]}
    )


def with_start_seconds(event: DataFrame) -> DataFrame:
    """Add ``start_seconds``, the start time in seconds since midnight."""
    return event.withColumn(
        "start_seconds", seconds_since_midnight(F.col("start_time"))
    )
