"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split into chunks (Ding et al., "Fewer truncations improve
language modeling", 2024). :mod:`linernotes.llm.packing_plan` builds the plan from the histogram of
chunk lengths, one row per length. The slots of all sequences are sorted by length, so the *n*-th
chunk by length is assigned to the *n*-th slot and tasks can place each chunk independently.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.documents import get_unused_column_name, sanitized_text
from linernotes.llm.packing_plan import Plan, plan_sequences
from linernotes.llm.ragged import (
    offsets_from_sizes,
    pack_lists,
    concat_ranges,
    row_indices,
    unpack_lists,
)
from linernotes.llm.staging import settle
from linernotes.llm.tasks import make_struct_array, text_batches
from linernotes.llm.tokenizing import ENCODING_SLICE_BYTES, id_checksums, shared_encoder
from linernotes.operators.ordering import add_row_numbers

SEQUENCE_TOKENS = 2048

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"


def _chunk_token_ids(
    doc_ids: pa.Array, id_lists: pa.ListArray, capacity: int
) -> pa.RecordBatch:
    token_ids, offsets = unpack_lists(id_lists)
    n_chunks = -(-np.diff(offsets) // capacity)
    doc_indices = row_indices(n_chunks)
    chunk_indices = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_offsets = np.append(
        offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
    )
    chunks = pack_lists(token_ids, chunk_offsets)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": np.diff(chunk_offsets),
            "ids_crc32": id_checksums(chunks),
            "ids": chunks,
        }
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the token ids into chunks.

    Returns ``(doc_id, piece, start, length, ids_crc32, ids)`` per chunk.

    Every chunk except a document's last has ``capacity`` tokens, regardless of document length. A
    null or empty text produces one chunk containing only ``end_id``. Duplicate rows and null ids
    are processed normally, other columns are ignored, and empty input returns no rows.
    """
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file)

    def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, ENCODING_SLICE_BYTES):
            yield _chunk_token_ids(
                batch["doc_id"], get_encoder().encode(batch["text"], end_id), capacity
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(chunk_batches, _CHUNK_SCHEMA)


def _build_slot_runs(plan: Plan) -> np.ndarray:
    """Run-length encode the plan's slots, sorted by length.

    Each row is (length, first sequence id, sequence count, slots per sequence, first offset).
    """
    runs, sequence_id = [], 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_slots in Counter(configuration).items():
            runs.append((length, sequence_id, count, n_slots, offset))
            offset += length * n_slots
        sequence_id += count
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _lookup_slots(ranks: pa.Array, runs: np.ndarray) -> pa.Array:
    run_offsets = offsets_from_sizes(runs[:, 2] * runs[:, 3])
    run_index = np.searchsorted(run_offsets, ranks.to_numpy(), "right") - 1
    length, first_sequence, _, n_slots, first_offset = runs[run_index].T
    sequence_index, slot_index = np.divmod(
        ranks.to_numpy() - run_offsets[run_index], n_slots
    )
    return make_struct_array(
        sequence_id=first_sequence + sequence_index,
        offset=first_offset + slot_index * length,
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and ``offset`` to chunks from :func:`tokenize_and_chunk`.

    Chunks of equal length are assigned slots in ``doc_id``, ``piece``, ``ids_crc32`` order. Ranking
    is range-partitioned on that order, so even the most common length does not cause skew. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Drop ``ids`` first if only the layout is
    needed.
    """
    row_id_col = get_unused_column_name(chunks, "row")
    materialized = settle(
        chunks.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    demand = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in materialized.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"Every piece must have between 1 and {capacity} ids.")
        demand[length] = count
    runs = _build_slot_runs(plan_sequences(demand))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def slot_udf(ranks: pa.Array) -> pa.Array:
        return _lookup_slots(ranks, runs)

    sort_cols = ["length", "doc_id", "piece", "ids_crc32", row_id_col]
    ranked = add_row_numbers(materialized.select(*sort_cols), sort_cols, "number")
    slots = ranked.select(
        row_id_col, slot_udf(F.col("number") - 1).alias("slot")
    ).select(row_id_col, "slot.*")
    return materialized.join(slots, row_id_col).drop(row_id_col)


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence.

    ``offsets`` holds the start position of each chunk. Each aggregation group is a single sequence,
    so its size is bounded by the capacity.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
