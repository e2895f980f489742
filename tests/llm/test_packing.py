"""Tests that packing preserves all token IDs and uses a near-optimal number of sequences."""

import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from linernotes.llm import queries
from linernotes.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_chunks_to_sequences,
)
from linernotes.llm.packing_plan import (
    find_best_configurations,
    pack_best_fit_decreasing,
    plan_sequences,
    solve_relaxation,
)
from tests.helpers import to_multiset
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_corpus_texts,
    with_conflicting_columns,
)


def build_length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def assert_plan_matches_demand(plan, demand):
    assert all(
        0 < sum(chunk_lengths) < len(demand) and count > 0
        for chunk_lengths, count in plan.items()
    )
    packed_counts = Counter()
    for chunk_lengths, count in plan.items():
        packed_counts.update(
            {
                length: n_chunks * count
                for length, n_chunks in Counter(chunk_lengths).items()
            }
        )
    assert [packed_counts[length] for length in range(len(demand))] == demand.tolist()


def test_knapsack_finds_best_configuration_for_each_length():
    prices = np.array([0, 0, 0.1, 0.35, 0, 0.4, 0, 0.75, 0, 0, 0, 0])
    lengths = np.flatnonzero(prices)
    feasible_configs = [
        c
        for c in itertools.combinations_with_replacement([0, *lengths], 5)
        if sum(c) <= 11
    ]
    for length, config in zip(lengths, find_best_configurations(prices, lengths)):
        assert length in config and config.sum() <= 11
        best_value = max(
            prices[list(candidate)].sum()
            for candidate in feasible_configs
            if length in candidate
        )
        assert prices[config].sum() == pytest.approx(best_value)


def test_linear_program_is_optimal_on_best_fit_worst_case():
    demand = build_length_histogram([1030, 524, 518, 500, 500] * 600, 2048)
    assert pack_best_fit_decreasing(demand).total() == 1100
    assert sum(solve_relaxation(demand).values()) == pytest.approx(900, rel=1e-3)
    assert plan_sequences(demand).total() == 900


def test_medium_lengths_pack_within_one_percent_of_lower_bound():
    lengths = np.random.default_rng(1).integers(400, 1000, 100_000)
    demand = build_length_histogram(lengths, 2048)
    lower_bound = lengths.sum() / 2048
    assert (
        plan_sequences(demand).total()
        < 1.01 * lower_bound
        < 0.95 * pack_best_fit_decreasing(demand).total()
    )


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_each_chunk_exactly_once_at_any_scale(seed):
    rng = np.random.default_rng(seed)
    capacity = (1, 2, 17, 64)[seed % 4]
    lengths = rng.integers(1, capacity + 1, (0, 5, 300)[seed % 3])
    demand = build_length_histogram(lengths, capacity) * 10 ** rng.integers(
        0, 10, capacity + 1
    )
    assert_plan_matches_demand(plan_sequences(demand), demand)


def test_layout_is_complete_contiguous_and_near_optimal(spark, any_corpus, ids_of):
    expected = []
    for doc_id, text in read_corpus_texts(any_corpus):
        token_ids = np.array([*ids_of(text), 0], "<u4")
        for chunk_idx, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, chunk_idx, start, len(chunk), zlib.crc32(chunk)))
    layout = queries.packing_layout(spark, any_corpus).orderBy("offset").collect()
    assert to_multiset(row[:5] for row in layout) == to_multiset(expected)
    sequence_lengths = defaultdict(int)
    for row in layout:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 2048) + 1


def test_sequences_preserve_rows_with_null_or_duplicate_doc_ids(
    spark, tokenizer_file, ids_of
):
    rows = [
        (n % 9 or None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200)] * 3)
    ]
    rows += [(1, "same")] * 40
    docs_df = with_conflicting_columns(documents(spark, rows), "length", "ids")
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_file, end_id=7, capacity=32)
    assigned_df = assign_chunks_to_sequences(
        with_conflicting_columns(chunks_df, "offset", "slot", "number"), capacity=32
    )
    actual = [
        (doc_id, *token_ids[start:stop])
        for _, token_ids, doc_ids, offsets in assemble_sequences(assigned_df).collect()
        for doc_id, start, stop in zip(doc_ids, offsets, [*offsets[1:], 32])
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in itertools.batched([*ids_of(text), 7], 32)
    )
    assert assigned_df.first().row == "my row"


def test_layout_is_independent_of_partitioning(spark, tokenizer_file):
    docs_df = documents(spark, [(n, generate_text(n, n % 17)) for n in range(200)])
    layouts = (
        to_multiset(
            assign_chunks_to_sequences(
                tokenize_and_chunk(docs_df.repartition(n), tokenizer_file, 0, 64).drop(
                    "ids"
                ),
                64,
            )
        )
        for n in (1, 5)
    )
    assert next(layouts) == next(layouts)


def test_rejects_chunk_exceeding_capacity(spark, tokenizer_file):
    chunks_df = tokenize_and_chunk(
        documents(spark, [(1, generate_text(1, 50))]), tokenizer_file, 0, capacity=64
    )
    with pytest.raises(ValueError, match="between 1 and 32"):
        assign_chunks_to_sequences(chunks_df, capacity=32)
