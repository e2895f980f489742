"""Remove passages that appear in an earlier document, using Aho-Corasick automata.

1. :mod:`linernotes.llm.passage_search` verifies which passages are duplicated across the corpus.
2. Each passage's text is read from the earlier document and joined to the documents repeating it.
3. Each document shard compiles its passages into automata and scans all of its texts for every
   occurrence. Only exact matches are removed.

Each shard builds automata only for the passages it needs, so they stay small and each text is
scanned by only a few, regardless of how many duplicate passages the corpus contains.
"""

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.documents import get_unused_column_name, sanitized_text
from linernotes.llm.passage_search import recurring_passages
from linernotes.llm.ragged import offsets_from_sizes
from linernotes.llm.staging import settle
from linernotes.llm.tasks import slices_by_size, make_text_udf
from linernotes.operators.joins import lookup_join

# Text bytes per document shard, and phrase characters per automaton (60 bytes of memory each).
SHARD_BYTES = 2**20
AUTOMATON_LETTERS = 2**19

_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "n_removed": pa.int64(), "rest": pa.string()}
)


def _to_search_string(joined_words: bytes) -> str:
    """Decode one character per byte and pad with spaces so that only whole words match."""
    return f" {joined_words.decode('latin-1')} "


def _build_automata(passages: pa.StructArray) -> Iterator[ahocorasick.Automaton]:
    """Yield automata that map each phrase to its earliest known source id and its length."""
    table = pa.Table.from_struct_array(passages)
    earliest = table.group_by("phrase", use_threads=False).aggregate(
        [("source_id", "min")]
    )
    phrases = [
        _to_search_string(phrase.encode()) for phrase in earliest["phrase"].to_pylist()
    ]
    source_ids = earliest["source_id_min"].to_pylist()
    for s in slices_by_size(
        np.array([len(phrase) for phrase in phrases]), AUTOMATON_LETTERS
    ):
        automaton = ahocorasick.Automaton()
        for phrase, source_id in zip(phrases[s], source_ids[s]):
            automaton.add_word(phrase, (source_id, len(phrase)))
        automaton.make_automaton()
        yield automaton


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, str]:
    """Remove the words covered by ``spans`` and return their count and the remaining text.

    Span offsets refer to the search string, not the original text.
    """
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    start_idx, stop_idx = np.searchsorted(
        offsets_from_sizes(ends - starts + 1), spans
    ).T
    n_bins = len(starts) + 1
    deltas = np.bincount(start_idx, minlength=n_bins) - np.bincount(
        stop_idx, minlength=n_bins
    )
    is_removed = np.cumsum(deltas)[:-1] > 0
    # Removing a word also removes its trailing whitespace.
    keep_mask = np.repeat(
        np.append(True, ~is_removed), np.diff(starts, prepend=0, append=len(text))
    )
    remaining = data[keep_mask].tobytes()
    return (
        int(is_removed.sum()),
        (remaining.rstrip() if is_removed[-1] else remaining).decode(),
    )


def _deduplicate_shard(
    texts: pa.Array, doc_ids: pa.Array, passages: pa.Array
) -> pa.StructArray:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    search_texts = [_to_search_string(b" ".join(text.split())) for text in raw_texts]
    spans_by_doc = [[] for _ in raw_texts]
    for automaton in _build_automata(passages.flatten()):
        for doc_id, search_text, spans in zip(
            doc_ids.to_pylist(), search_texts, spans_by_doc
        ):
            if doc_id is not None:
                matches = automaton.iter(search_text)
                spans += [
                    (end + 1 - size, end)
                    for end, (source_id, size) in matches
                    if source_id < doc_id
                ]
    results = [
        (
            search_text.count(" ") - 1 if search_text != "  " else 0,
            *(_remove_spans(text, spans) if spans else (0, None)),
        )
        for text, search_text, spans in zip(raw_texts, search_texts, spans_by_doc)
    ]
    return pa.array(results, _RESULT_TYPE)


def _phrases_by_document(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Collect the text and source id of the duplicate passages in each document."""
    span_cols = ["source_id", "first_word", "n_words"]
    spans = passages.select(*span_cols).distinct()
    spans_by_source = spans.groupBy("source_id").agg(
        F.collect_list(F.struct(*span_cols[1:])).alias("spans")
    )
    phrase = F.array_join(
        F.slice("words", F.col("first_word") + 1, F.col("n_words")), " "
    )
    phrases = (
        texts.withColumnRenamed("doc_id", "source_id")
        .join(spans_by_source, "source_id")
        .withColumn("words", F.regexp_extract_all("text", F.lit(r"\S+"), 0))
        .select("source_id", "words", F.inline("spans"))
        # Another row with the same id may be too short for the span.
        .filter(F.col("first_word") + F.col("n_words") <= F.size("words"))
        .select(*span_cols, phrase.alias("phrase"))
    )
    return (
        lookup_join(passages, phrases, span_cols)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("source_id", "phrase")).alias("phrases"))
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, scans: int = 2
) -> DataFrame:
    """Remove every ``width``-word n-gram from ``text`` that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and matched exactly, always against the original input.
    Adds or replaces the columns ``n_words`` (before removal) and ``n_removed``. Other columns and
    the spacing of the remaining words are preserved. Increasing ``scans`` reduces shuffle space.

    No rows are dropped, even if all their words are removed. Null, empty and short texts are
    unchanged, and long texts are searched in full. Repetition within a single document is kept.
    Rows with the same id, including duplicate rows, are not deduplicated against each other. Rows
    with a null id are neither modified nor used as a source. Empty input produces empty output.
    """
    if width < 1 or scans < 1:
        raise ValueError("The width and the number of scans must be at least 1.")
    texts = docs.select("doc_id", sanitized_text().alias("text")).filter(
        F.isnotnull("doc_id")
    )
    doc_phrases = settle(
        _phrases_by_document(texts, recurring_passages(texts, width, scans))
    )
    join_key, phrases_col, result_col = (
        get_unused_column_name(docs, name) for name in ("to", "phrases", "outcome")
    )
    dedup_udf = make_text_udf(
        _deduplicate_shard, "n_words long, n_removed long, rest string", SHARD_BYTES
    )
    # Force a sort-merge join. A frequent passage is stored only once on disk, so file size can
    # underestimate the size of a broadcast.
    doc_phrases = doc_phrases.toDF(join_key, phrases_col).hint("merge")
    return (
        docs.join(doc_phrases, F.col("doc_id") == F.col(join_key), "left")
        # Mark the UDF nondeterministic so filter pushdown on the counts cannot evaluate it twice.
        .withColumn(
            result_col,
            dedup_udf.asNondeterministic()(sanitized_text(), "doc_id", phrases_col),
        )
        .withColumn("text", F.coalesce(f"{result_col}.rest", "text"))
        .withColumns(
            {name: F.col(result_col)[name] for name in ("n_words", "n_removed")}
        )
        .drop(join_key, phrases_col, result_col)
    )
