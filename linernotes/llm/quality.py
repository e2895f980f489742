"""Evaluate document quality using repetition heuristics and similarity to trusted text.

Two multinomials over hashed byte n-grams are fitted in a single scan: one on trusted documents and
one on the raw corpus. A document's score is its mean log-likelihood ratio per n-gram, as in
Xie et al., "Data selection for language models via importance resampling" (2023), but documents are
filtered by a threshold instead of resampled. Byte n-grams capture spacing, case and punctuation,
and work for scripts without spaces. No text is shuffled.

The raw multinomial is reweighted to match the language distribution of the trusted text. Otherwise
an entire language with few trusted documents would score as low quality. As a result, a known
language with no trusted documents is excluded from the raw multinomial, and low-quality text found
only there scores about 0. Text of unknown language is not exempt: its weight is at least its share
of the corpus.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.documents import sanitized_text, with_struct_fields
from linernotes.llm.ragged import (
    offsets_from_sizes,
    concat_ranges,
    duplicate_indices,
    row_indices,
    row_sums,
    unpack_bytes,
)
from linernotes.llm.staging import settle
from linernotes.llm.tasks import make_struct_array, text_batches, make_text_udf
from linernotes.llm.words import GOLDEN_RATIO_64, Words, mix64

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# Additive smoothing for trusted and scaled raw counts, so rare n-grams get near-zero weight.
_PSEUDO_COUNT = 5
# Mixture weight of the raw distribution in the target, which caps the penalty per n-gram.
_RAW_SHARE = 0.05
# Fixed-point scale: fractions are summed as integers so results do not depend on summation order.
_PARTS = 2**20
# Languages are hashed into this many strata to bound the memory each task uses for counts.
_N_STRATA = 64
# Dedicated stratum for text of unknown language.
_UNKNOWN_STRATUM = _N_STRATA

_COUNTS_SCHEMA = "stratum bigint, bucket bigint, trusted bigint, raw bigint"
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, score double"""


@dataclass(frozen=True)
class NgramSpace:
    """Feature space of byte n-grams of length ``order``, hashed into ``2 ** bits`` buckets."""

    order: int = 3
    bits: int = 17

    def buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash bucket of every n-gram and the n-gram count of each text."""
        data, offsets = unpack_bytes(texts)
        hashes = np.zeros(len(data), np.uint64)
        for shift in range(min(self.order, len(data))):
            hashes[: len(data) - shift] += data[shift:]
            hashes *= GOLDEN_RATIO_64
        hashes >>= 64 - self.bits
        sizes = np.diff(offsets)
        n_partial = np.minimum(sizes, self.order - 1)
        buckets = np.delete(
            hashes.view(np.int64), concat_ranges(offsets[1:] - n_partial, n_partial)
        )
        return buckets, sizes - n_partial


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-likelihood ratios of trusted text to the raw corpus."""

    space: NgramSpace
    weights: np.ndarray

    @classmethod
    def from_counts(
        cls, space: NgramSpace, trusted_counts: np.ndarray, expected_counts: np.ndarray
    ) -> "QualityModel":
        """Build a model from trusted counts and raw counts scaled to the same total."""
        ratio = (trusted_counts + _PSEUDO_COUNT) / (expected_counts + _PSEUDO_COUNT)
        log_ratio = np.log((1 - _RAW_SHARE) * ratio + _RAW_SHARE)
        return cls(space, np.rint(log_ratio * _PARTS).astype(np.int32))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log-likelihood ratio in nats, or 0 if it has no n-grams."""
        buckets, ngram_counts = self.space.buckets(texts)
        total = row_sums(self.weights[buckets], offsets_from_sizes(ngram_counts))
        return total / np.maximum(ngram_counts, 1) / _PARTS


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], space: NgramSpace
) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros((2, 2**space.bits), np.int64))
    for batch in text_batches(batches):
        groups = 2 * batch["stratum"].to_numpy() + batch["trusted"].to_numpy(
            zero_copy_only=False
        )
        for group in np.unique(groups).tolist():
            buckets, _ = space.buckets(batch["text"].filter(groups == group))
            counts[group // 2][group % 2] += np.bincount(
                buckets, minlength=2**space.bits
            )
    for stratum, (untrusted, trusted) in counts.items():
        nonzero = np.flatnonzero(raw := untrusted + trusted)
        columns = [
            np.full(len(nonzero), stratum),
            nonzero,
            trusted[nonzero],
            raw[nonzero],
        ]
        yield pa.record_batch(columns, ["stratum", "bucket", "trusted", "raw"])


def _assign_stratum(language: Column) -> Column:
    is_known = ~F.lower(F.trim(language.cast("string"))).isin("", "und")
    return F.when(is_known, F.pmod(F.xxhash64(language), _N_STRATA)).otherwise(
        _UNKNOWN_STRATUM
    )


def _compute_stratum_weights(stratum_counts: DataFrame) -> list[float]:
    """Compute per-stratum weights that scale the raw counts to sum to the trusted total."""
    trusted, raw = totals = np.zeros((2, _N_STRATA + 1))
    for stratum, *sums in (
        stratum_counts.groupBy("stratum").sum("trusted", "raw").collect()
    ):
        totals[:, stratum] = sums
    expected = trusted.copy()
    min_unknown = trusted.sum() * (raw[_UNKNOWN_STRATUM] / max(raw.sum(), 1))
    if min_unknown > trusted[_UNKNOWN_STRATUM]:
        expected *= (trusted.sum() - min_unknown) / (
            trusted.sum() - trusted[_UNKNOWN_STRATUM]
        )
        expected[_UNKNOWN_STRATUM] = min_unknown
    return (expected / np.maximum(raw, 1)).tolist()


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    max_trusted: int = 200_000,
    space: NgramSpace = NgramSpace(),
) -> QualityModel:
    """Fit the raw multinomial on ``docs`` and the target on the documents in ``trusted_ids``.

    At most ``max_trusted`` values of ``trusted_ids.doc_id`` are sampled by hash to bound the
    broadcast size. Null and unmatched ids select no documents, and without trusted text all scores
    are 0. Text whose ``lang`` is missing, null, blank or ``und`` is of unknown language and always
    contributes. A known language without trusted text gets zero weight. The driver collects one
    row per bucket.
    """
    sampled_ids = (
        trusted_ids.select("doc_id", F.lit(True).alias("trusted"))
        .dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_trusted)
    )
    language = F.col("lang") if "lang" in docs.columns else F.lit(None)
    stratum = _assign_stratum(language).alias("stratum")
    sums = [F.sum(name).alias(name) for name in ("trusted", "raw")]
    stratum_counts = settle(
        docs.select("doc_id", stratum, sanitized_text().alias("text"))
        .join(F.broadcast(sampled_ids), "doc_id", "left")
        .select("stratum", "text", F.isnotnull("trusted").alias("trusted"))
        .mapInArrow(partial(_count_ngrams, space=space), _COUNTS_SCHEMA)
        .groupBy("stratum", "bucket")
        .agg(*sums)
    )
    weight = F.lit(_compute_stratum_weights(stratum_counts))[
        F.col("stratum").cast("int")
    ]
    totals = (
        stratum_counts.withColumn(
            "expected", F.round(F.col("raw") * weight * _PARTS).cast("long")
        )
        .groupBy("bucket")
        .sum("trusted", "expected")
    )
    buckets, trusted, expected = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    counts = np.zeros((2, 2**space.bits))
    counts[:, buckets] = trusted, expected / _PARTS
    return QualityModel.from_counts(space, *counts)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    keys = np.sort(
        (row_indices(lines.counts) << 32 | lines.codes)[is_nonblank[lines.codes]]
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW)
    duplicates = np.sort(duplicate_indices(windows.hashes + mix64(windows.texts)))
    gaps = np.diff(windows.starts[duplicates], prepend=-REPEAT_WINDOW)
    duplicate_counts = np.bincount(
        windows.texts[duplicates], minlength=len(words.counts)
    )
    return row_sums(
        np.minimum(gaps, REPEAT_WINDOW), offsets_from_sizes(duplicate_counts)
    )


def _compute_metrics(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    words = Words.from_texts(texts)
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.total(pc.utf8_length(words.vocabulary)),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOL_PATTERN)
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        score=model.score(texts),
    )


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = -0.25,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics and pass/fail flags, replacing existing columns of the same names.

    - ``n_words``, ``word_chars``: counts of words (split on ASCII whitespace) and their code points.
    - ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by eight-word windows that occur more than once.
    - ``score``: the log-likelihood ratio per n-gram. Text similar to the trusted set scores 0 or
      slightly above, so ``min_score`` is negative to avoid dropping rows from a clean corpus.
    - ``base_failed``: the text is too short or too repetitive.
    - ``kept``: the text passes the base checks and scores at least ``min_score``.

    Each row is evaluated on its text alone, regardless of its id or any duplicate rows. Null text
    is treated as empty and fails as too short; long text is not truncated. Empty input produces
    empty output.
    """
    metrics_udf = make_text_udf(partial(_compute_metrics, model=model), _METRICS_SCHEMA)
    # Mark the UDF nondeterministic so predicate pushdown on the flags does not evaluate it twice.
    docs_with_metrics = with_struct_fields(
        docs, metrics_udf.asNondeterministic()(sanitized_text())
    )
    too_short = F.col("n_words") < min_words
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = too_short | too_repetitive
    return docs_with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, **thresholds: float
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality` with ``thresholds``, columns unchanged."""
    scored = evaluate_quality(
        docs.select("text", F.struct("*").alias("row")), model, **thresholds
    )
    return scored.filter("kept").select("row.*")
