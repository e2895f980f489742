"""Bitmap expressions that encode integer sets in 64-bit words."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit word that holds the value's bit."""
    return F.shiftright(value, 6)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return a single-bit mask for the value's position within its 64-bit word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(value, 64).cast("int")
    )
