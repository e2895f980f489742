"""Surrogate key generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# (start, length) of each group of hex digits in a UUID.
_UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))


def surrogate_key(table: str, *parts: Column | str) -> Column:
    """Hash the non-null integers that identify a row of ``table`` into a UUID-formatted key.

    Unlike a random UUID, the key is deterministic across task retries and job reruns.
    """
    digest = F.md5(F.concat_ws("/", F.lit(table), *parts))
    return F.concat_ws(
        "-", *(F.substring(digest, start, length) for start, length in _UUID_GROUPS)
    )
