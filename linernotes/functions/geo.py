"""Geographic coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r" *(-?[0-9]+(?:\.[0-9]+)?) *"
_POINT_PATTERN = rf"\A\({_NUMBER_PATTERN},{_NUMBER_PATTERN}\)\z"


def parse_point(text: Column) -> Column:
    """Parse ``(latitude,longitude)`` into a struct; return null if malformed or out of range."""
    latitude, longitude = (
        F.regexp_extract(text, _POINT_PATTERN, n).try_cast("double") for n in (1, 2)
    )
    is_valid = (
        text.rlike(_POINT_PATTERN) & (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    )
    return F.when(
        is_valid, F.struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )
