"""Tests for MinHash deduplication against brute-force pairwise Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.llm import odd_sketches, plain_sql, queries
from linernotes.llm.minhash_dedup import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from linernotes.llm.odd_sketches import (
    Banding,
    hamming_distances,
    compute_minhash_samples,
    compute_odd_sketch,
)
from linernotes.llm.tiles import tile_non_core_pairs
from linernotes.session import temporary_settings
from tests.helpers import CLUSTER_LIKE_CONF, to_multiset, run_sql
from tests.llm.components import find_connected_components
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    words = split_words(ascii_lower(text))
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_dedup(rows, threshold_percent):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [
            n
            for n, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= threshold_percent * len(a | b)
        ]
        for a in shingle_sets
    ]
    component_ids = find_connected_components(ids, adjacency)
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(ids, shingle_sets, component_ids)
    ]


def collect_duplicate_groups(docs_df, **options):
    return to_multiset(
        row[:4] for row in find_near_duplicate_groups(docs_df, **options).collect()
    )


def test_query_matches_reference_sql(spark, any_corpus):
    columns, expected = run_sql(any_corpus, plain_sql.SIMILAR_DOCUMENT_GROUPS)
    groups_df = queries.similar_document_groups(spark, any_corpus)
    assert groups_df.columns == columns
    assert to_multiset(groups_df) == to_multiset(expected)


@pytest.mark.parametrize("union", [20, 200, 20_000])
def test_sketches_estimate_high_similarity_without_false_negatives(union):
    rng = np.random.default_rng(union)
    n_differing = union * 3 // 20
    distances = []
    for _ in range(150):
        hashes = rng.integers(2**64, size=union, dtype=np.uint64)
        sketches = [
            compute_odd_sketch(compute_minhash_samples(subset))
            for subset in (hashes[1:], hashes[: 1 - n_differing])
        ]
        first, second = (np.frombuffer(sketch, np.uint64) for sketch in sketches)
        distances.append(hamming_distances(first, second[None])[0])
    n_bits = odd_sketches.SKETCH_BITS
    estimates = 1 + n_bits * np.log1p(-2 / n_bits * np.array(distances)) / (
        4 * odd_sketches.N_SAMPLES
    )
    assert (
        estimates.mean() == pytest.approx(0.85, abs=0.006) and estimates.std() < 0.022
    )
    assert (
        max(distances) < Banding.for_threshold(0.85).max_differing_bits < 0.25 * n_bits
    )


@pytest.mark.parametrize(
    ("percent", "block_shingles"), [(85, 2**20), (85, 4_000), (80, 10_000)]
)
def test_groups_near_threshold_match_brute_force(spark, percent, block_shingles):
    texts = [
        replace_random_words(generate_text("hot", 110), n, n % 5) for n in range(260)
    ]
    texts += [
        replace_random_words(generate_text(n % 30, 60 + n % 30 * 9), n, n % 4)
        for n in range(120)
    ]
    for step in range(40):
        texts.append(replace_random_words(texts[-1], step, 3))
    rows = list(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    with temporary_settings(spark, CLUSTER_LIKE_CONF):
        docs_df = documents(spark, rows)
        actual = collect_duplicate_groups(
            docs_df, threshold=percent / 100, block_shingles=block_shingles
        )
    assert actual == to_multiset(brute_force_dedup(rows, percent))


def test_threshold_is_inclusive_and_each_edge_case_row_gets_a_result(spark):
    words = [f"w{n}" for n in range(24)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:21]).upper()),
        (3, " ".join(words[4:])),
    ]
    rows += [
        (2, "É b"),
        (4, "é b"),
        (5, "É\tB"),
        (5, "É\tB"),
        (None, "é B"),
        (None, "alone"),
    ]
    rows += enumerate(
        [
            *EDGE_CASE_TEXTS * 2,
            *(replace_random_words(generate_text(0, 90_000), n, 9) for n in (0, 1)),
        ],
        10,
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "kept", "bands", "document_key"
    )
    expected = brute_force_dedup(rows, 85)
    assert expected[:3] == [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)]
    assert collect_duplicate_groups(docs_df, threshold=0.85) == to_multiset(expected)


def test_keeps_exactly_one_complete_row_per_group(spark):
    text = generate_text(1, 200)
    rows = [
        (2, text, "b"),
        (2, text, "a"),
        (2, text, "a"),
        (3, replace_random_words(text, 1, 2), "c"),
    ]
    rows += [
        (None, text, "d"),
        *[(None, "own", "e")] * 2,
        (4, None, "f"),
        (5, None, "g"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.source for row in deduplicated_df.collect()) == [
        "a",
        "e",
        "f",
        "g",
    ]


def test_tiles_cover_all_non_core_pairs_and_skip_core_pairs(spark):
    members_df = spark.range(2_000).selectExpr(
        "id node", "id % 2 family", "id >= 120 in_core"
    )
    grouped_tiles = tile_non_core_pairs(members_df, "family", F.lit(1), 40).groupBy(
        "family", "tile"
    )
    tile_nodes = [
        set(row[2]) for row in grouped_tiles.agg(F.collect_list("node")).collect()
    ]
    assert max(map(len, tile_nodes)) < 130 and sum(map(len, tile_nodes)) < 8_000
    for node in range(120):
        paired_nodes = set().union(*(tile for tile in tile_nodes if node in tile))
        assert paired_nodes == set(range(node % 2, 2_000, 2))
