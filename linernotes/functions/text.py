"""Text normalization, tokenization and similarity for matching names and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches trailing notes such as " (live) (remix)" in reversed text. Anchoring at the start of the
# reversed text keeps the match linear in its length.
_REVERSED_NOTES_PATTERN = r"\A(?:\)[^()]*+\( *+)++"


def title_key(title: Column) -> Column:
    """Lowercase and trim the title, and strip trailing parenthesised notes."""
    trimmed = F.trim(title)
    base_title = F.reverse(
        F.regexp_replace(F.reverse(trimmed), _REVERSED_NOTES_PATTERN, "")
    )
    return F.lower(F.when(trimmed.endswith(")"), base_title).otherwise(trimmed))


def normalize_text(text: Column) -> Column:
    """Lowercase and trim the text, and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(text)), " {2,}", " ")


def tokenize_words(text: Column) -> Column:
    """Split the text into lowercase tokens of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def character_ngrams(text: Column, width: int) -> Column:
    """Return all n-grams of ``width`` code points in order; empty if the text is shorter."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{width}}}))."), 1)


def trigram_set(text: Column) -> Column:
    """Return the distinct trigrams of the normalized text."""
    return F.array_distinct(character_ngrams(normalize_text(text), 3))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection size over the union size of two sets; null if both are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )
