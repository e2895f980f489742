"""Parse raw dump fields into typed values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that represent null and boolean values in the dumps.
NULL_TOKEN = "\\N"
TRUE_TOKENS = ("t", "True")
FALSE_TOKENS = ("f", "False")

_INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"


def null_if_token(text: Column, token: str = NULL_TOKEN) -> Column:
    """Return null if the text equals ``token``, otherwise the text unchanged."""
    return F.when(text != token, text)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return null_if_token(text, "")


def safe_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long, ignoring outer whitespace; null if invalid.

    A failed cast costs a JVM exception and a regex costs ten casts, so comparisons short-circuit
    most values. Null tokens and words sort after every integer. Only padded text needs the regex,
    because the cast would strip control characters as well as whitespace.
    """
    is_unpadded = (text >= "+") & F.lit(string.digits).contains(
        F.substring(text, -1, 1)
    )
    return F.when(
        (text < ":") & (is_unpadded | text.rlike(_INTEGER_PATTERN)),
        text.try_cast("long"),
    )


def is_unreadable_integer(text: Column) -> Column:
    """Return true if the text is neither a missing value nor a valid integer."""
    return text.isNotNull() & ~text.isin("", NULL_TOKEN) & safe_integer(text).isNull()


def strict_integer(text: Column, column_name: str) -> Column:
    """Like :func:`safe_integer`, but an invalid value fails the query and appears in the error."""
    error_message = F.concat(
        F.lit(f"{column_name} is not an integer: '"), text, F.lit("'")
    )
    return F.coalesce(
        safe_integer(text),
        F.when(~text.isin("", NULL_TOKEN), F.raise_error(error_message)),
    )


def flag(text: Column) -> Column:
    """Parse an exact true or false token as a boolean; return null for anything else."""
    return F.when(text.isin(*TRUE_TOKENS), True).when(text.isin(*FALSE_TOKENS), False)
