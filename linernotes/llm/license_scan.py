"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

A *token* is a word bigram. Each text is split into *blocks* of words with 50% overlap, so a notice
falls entirely within one block regardless of line wrapping. A block matches a template if it
contains at least a given fraction of the template's distinct tokens.

The join follows Xiao et al., "Efficient similarity joins for near duplicate detection" (2008):
tokens are ordered by ascending corpus frequency, and the prefix, length and positional filters
prune only pairs that cannot match. Out-of-vocabulary tokens cannot contribute to an overlap and are
dropped during the scan, so no text is shuffled.
"""

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.documents import sanitized_text
from linernotes.llm.license_notices import BASE_PHRASES, TEMPLATES
from linernotes.llm.staging import settle

# Lowercase ASCII letters, digits and all non-ASCII characters. The most common are tested first.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# Limits the size of the template broadcast, which takes well under a kilobyte per token.
MAX_TEMPLATE_TOKENS = 100_000

_LEADING_WORD_SCHEMA = "word string, followers array<string>, first_token bigint"
_INDEX_SCHEMA = "rank int, template int, template_at int, label string, wanted array<int>, needed int"

Notices = Sequence[tuple[str, str]]
Vocabulary = dict[tuple[str, str], int]


def _words(notice: str) -> list[str]:
    return re.findall(WORD_PATTERN, notice.encode().lower().decode())


def _build_vocabulary(notices: Notices) -> Vocabulary:
    if any(len(_words(notice)) < 2 for _, notice in notices):
        raise ValueError("Every template and phrase needs at least two words.")
    tokens = [token for _, notice in notices for token in pairwise(_words(notice))]
    if len(tokens) > MAX_TEMPLATE_TOKENS:
        raise ValueError(f"The templates hold more than {MAX_TEMPLATE_TOKENS} tokens.")
    return {token: token_id for token_id, token in enumerate(sorted(set(tokens)))}


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a broadcast DataFrame from template-derived rows, encoded as a single JSON literal."""
    literal = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return F.broadcast(spark.tvf.inline(literal))


def _scan(docs: DataFrame, vocabulary: Vocabulary, phrases: Notices) -> DataFrame:
    """Return each position where a vocabulary token starts, plus position 0 of every document."""
    next_words_by_word: dict[str, list[str]] = {}
    for word, next_word in vocabulary:
        next_words_by_word.setdefault(word, []).append(next_word)
    leading_words = [
        {
            "word": word,
            "followers": next_words,
            "first_token": vocabulary[word, next_words[0]],
        }
        for word, next_words in next_words_by_word.items()
    ]

    def matches_at_position(phrase: str) -> Column:
        words = enumerate(_words(phrase))
        return reduce(
            and_,
            (F.get("words", F.col("place") + offset) == word for offset, word in words),
        )

    lowercase_text = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    next_word = F.array_position("followers", F.get("words", F.col("place") + 1))
    phrase_labels = F.array(
        *(F.when(matches_at_position(phrase), label) for label, phrase in phrases)
    )
    return (
        docs.select(
            "doc_id",
            F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .select("*", F.posexplode_outer("words").alias("place", "word"))
        .join(
            _create_literal_df(docs.sparkSession, leading_words, _LEADING_WORD_SCHEMA),
            "word",
            "left",
        )
        .withColumn("token", F.col("first_token") + F.nullifzero(next_word) - 1)
        .withColumn("place", F.coalesce("place", F.lit(0)))
        .filter(F.isnotnull("token") | (F.col("place") == 0))
        .select(
            "row",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.col("place").cast("long"),
            "token",
            phrase_labels.cast("array<string>").alias("phrases"),
        )
    )


def _rank_tokens_by_frequency(hits: DataFrame, n_tokens: int) -> list[int]:
    """Return each token's frequency rank, rarest first. Collects one row per vocabulary token."""
    counts = dict(hits.groupBy("token").count().collect())
    sorted_tokens = sorted(
        range(n_tokens), key=lambda token: (counts.get(token, 0), token)
    )
    return sorted(range(n_tokens), key=sorted_tokens.__getitem__)


def _build_prefix_index(
    templates: list[tuple[str, list[int]]], threshold: float
) -> list[dict]:
    """Index each template's prefix: the tokens that can be the first it shares with a match."""
    index = []
    for template_id, (label, ranks) in enumerate(templates):
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        entry = {
            "template": template_id,
            "label": label,
            "wanted": ranks,
            "needed": min_overlap,
        }
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index += [
            {**entry, "rank": rank, "template_at": pos}
            for pos, rank in enumerate(prefix)
        ]
    return index


def _build_token_blocks(hits: DataFrame, ranks: list[int], stride: int) -> DataFrame:
    """Return the sorted distinct token ranks of each block."""
    last_block = F.floor(F.col("place") / stride)
    block_ids = F.sequence(F.greatest(last_block - 1, F.lit(0)), last_block)
    token_ranks = [{"token": token, "rank": rank} for token, rank in enumerate(ranks)]
    return (
        hits.join(
            _create_literal_df(
                hits.sparkSession, token_ranks, "token bigint, rank int"
            ),
            "token",
        )
        .select("row", "rank", F.explode(block_ids).alias("block"))
        .groupBy("row", (F.col("block") * stride).alias("block_start"))
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
    )


def _containment_join(blocks: DataFrame, index: list[dict]) -> DataFrame:
    """Return ``(row, block_start, template, label, containment)`` once per matching pair."""
    min_overlap = min(entry["needed"] for entry in index)
    block_prefix = F.slice("held", 1, F.size("held") - min_overlap + 1)
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("block_at") >= F.col("needed")
    is_first_shared_token = ~F.arrays_overlap(
        "held", F.slice("wanted", 1, F.col("template_at"))
    )
    return (
        blocks.filter(F.size("held") >= min_overlap)
        .select("*", F.posexplode(block_prefix).alias("block_at", "rank"))
        .join(_create_literal_df(blocks.sparkSession, index, _INDEX_SCHEMA), "rank")
        .filter(length_filter & positional_filter & is_first_shared_token)
        .withColumn("overlap", F.size(F.array_intersect("held", "wanted")))
        .filter(F.col("overlap") >= F.col("needed"))
        .withColumn("containment", F.col("overlap") / F.size("wanted"))
        .select("row", "block_start", "template", "label", "containment")
    )


def scan_licenses(
    docs: DataFrame,
    threshold: float = 0.8,
    templates: Notices = TEMPLATES,
    phrases: Notices = BASE_PHRASES,
) -> DataFrame:
    """Detect licenses in each row. ``templates`` and ``phrases`` are ``(label, text)`` pairs.

    Output columns:

    - ``doc_id``, ``n_words``: words are matches of :data:`WORD_PATTERN` after lowercasing A to Z.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of phrase matches,
      their first and last word positions (null if there are none), and their sorted labels.
    - ``matches``: each block that contains at least ``threshold`` (inclusive) of a template's
      tokens, as ``(block_start, template, label, containment)``. Blocks have a stride of *n* words
      and a length of *2n*, where *n* is the number of words in the longest template.
    - ``labels``: the labels of all matched phrases and templates.
    - ``score``: the highest containment, or 0 if no template matches.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and rows
    with null ids each get their own result. Other columns are ignored, and empty input returns no
    rows.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "A scan needs a template and a threshold above 0 and at most 1."
        )
    vocabulary = _build_vocabulary([*templates, *phrases])
    hits = settle(_scan(docs, vocabulary, phrases))
    ranks = _rank_tokens_by_frequency(hits, len(vocabulary))
    template_ranks = [
        (
            label,
            sorted({ranks[vocabulary[token]] for token in pairwise(_words(notice))}),
        )
        for label, notice in templates
    ]
    stride = max(len(_words(notice)) for _, notice in templates)
    matches = _containment_join(
        _build_token_blocks(hits, ranks, stride),
        _build_prefix_index(template_ranks, threshold),
    )

    doc_metadata = hits.filter(F.col("place") == 0).select("row", "doc_id", "n_words")
    phrase_matches = hits.select(
        "row", "place", F.explode("phrases").alias("phrase")
    ).dropna()
    match = F.struct("block_start", "template", "label", "containment")
    return (
        doc_metadata.unionByName(phrase_matches, allowMissingColumns=True)
        .unionByName(matches.withColumn("match", match), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_words").alias("n_words"),
            F.count("phrase").alias("n_base"),
            F.min("place").alias("first_word"),
            F.max("place").alias("last_word"),
            F.sort_array(F.collect_set("phrase")).alias("base_labels"),
            F.sort_array(F.collect_set(F.coalesce("phrase", "label"))).alias("labels"),
            F.coalesce(F.max("containment"), F.lit(0.0)).alias("score"),
            F.sort_array(F.collect_list("match")).alias("matches"),
        )
        .drop("row")
    )
