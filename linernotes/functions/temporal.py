"""Build dates, times of day and durations from the catalogue's separate date and time fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_FOUR_DIGIT_YEAR = 1000
MAX_FOUR_DIGIT_YEAR = 9999

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def expand_two_digit_year(year: Column, pivot: int) -> Column:
    """Expand two-digit years to 20xx up to and including ``pivot``, and to 19xx above it."""
    return (
        F.when(year.between(0, pivot), year + 2000)
        .when(year.between(0, 99), year + 1900)
        .otherwise(year)
    )


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date; null if a part is null, the year is not four digits or the date is invalid."""
    in_range = (
        year.between(MIN_FOUR_DIGIT_YEAR, MAX_FOUR_DIGIT_YEAR)
        & month.between(1, 12)
        & day.between(1, 31)
    )
    # Adding days to the first of the month cannot fail; an invalid day rolls into the next month.
    date = F.date_add(F.make_date(year, month, F.lit(1)), (day - 1).cast("int"))
    return F.when(in_range, F.when(F.month(date) == month, date))


def year_span(begin_year: Column, end_year: Column) -> Column:
    """Return ``end_year - begin_year``, or null if either is null or the difference overflows."""
    return F.try_subtract(end_year, begin_year)


def seconds_since_midnight(text: Column) -> Column:
    """Parse ``HH:MM`` or ``HH:MM:SS`` as seconds since midnight; return null for anything else."""
    padded = F.rpad(text, 8, ":00")
    hours, minutes, seconds = (
        F.substring(padded, pos, 2).cast("long") for pos in (1, 4, 7)
    )
    return F.when(
        text.rlike(_TIME_OF_DAY_PATTERN), hours * 3600 + minutes * 60 + seconds
    )
