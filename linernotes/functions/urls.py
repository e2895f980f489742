"""URL normalization, URL parsing and slug generation."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME_PATTERN = r"\A(?:[a-z][a-z0-9+.-]*://)?"
_HOST_PATTERN = rf"{_SCHEME_PATTERN}(?:www\d?\.)?([^./?#:]+)\."
_PATH_PATTERN = rf"{_SCHEME_PATTERN}[^/?#]*/?([^?#]*)"
_PAGE_SUFFIX_PATTERN = r"\.(?:html?|php|aspx?)\z"

# Matches a URL whose query string contains only tracking parameters.
_TRACKING_URL_PATTERN = r"\A([^?]*+)\?(?:(?:ref|utm_[a-z]+)=[^&]*+&?)++\z"

# Maps accented Latin letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_url(url: Column) -> Column:
    """Lowercase a URL; strip its scheme, ``www``, fragment, tracking query and trailing slashes."""
    without_fragment = F.substring_index(F.lower(F.trim(url)), "#", 1)
    without_prefix = F.regexp_replace(
        without_fragment, rf"{_SCHEME_PATTERN}(?:www\.)?", ""
    )
    return F.rtrim(
        F.regexp_replace(without_prefix, _TRACKING_URL_PATTERN, "$1"), F.lit("/")
    )


def slug(text: Column) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Never returns null."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    normalized = F.when(
        F.octet_length(text) == F.length(text), F.lower(text)
    ).otherwise(unaccented)
    return F.coalesce(F.regexp_replace(normalized, r"[^\p{L}\p{N}]+", ""), F.lit(""))


def site_name(url: Column) -> Column:
    """Extract the first host label after any ``www``: ``blue-hour`` in ``www.blue-hour.example``."""
    return F.regexp_extract(F.lower(url), _HOST_PATTERN, 1)


def path_segments(url: Column) -> Column:
    """Split the lowercased path into decoded, non-empty segments, dropping any page extension."""
    path = F.regexp_extract(F.lower(url), _PATH_PATTERN, 1)
    decoded = F.coalesce(F.try_url_decode(path), path)
    return F.array_remove(
        F.split(F.regexp_replace(decoded, _PAGE_SUFFIX_PATTERN, ""), "/"), ""
    )


def strip_serial_number(segment: Column) -> Column:
    """Strip the numeric prefix or suffix that sites add to a name in a path segment."""
    return F.regexp_replace(segment, r"\A[0-9]+[-_]|[-_][0-9]+\z", "")
