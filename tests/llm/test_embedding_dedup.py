"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq

from linernotes.llm import queries
from linernotes.llm.embedding_dedup import find_near_duplicate_vectors
from linernotes.llm.projections import (
    estimate_passes_from_density,
    estimate_required_passes,
)
from tests.helpers import to_multiset
from tests.llm.components import find_connected_components
from tests.llm.made_up_corpus import table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    adjacency = [[] for _ in rows]
    valid_indices = [
        idx
        for idx, (_, vector) in enumerate(rows)
        if vector and None not in vector and np.isfinite(vector).all() and any(vector)
    ]
    for dim in {len(rows[idx][1]) for idx in valid_indices}:
        indices = np.array([idx for idx in valid_indices if len(rows[idx][1]) == dim])
        unit_vectors = np.array(
            [np.divide(rows[i][1], math.hypot(*rows[i][1])) for i in indices]
        )
        for idx, is_similar in zip(indices, unit_vectors @ unit_vectors.T >= 0.9):
            adjacency[idx] = [
                neighbor for neighbor in indices[is_similar] if neighbor != idx
            ]
    component_ids = find_connected_components(ids, adjacency)
    return [
        (vec_id, len(neighbors), component_id, vec_id == component_id)
        for vec_id, neighbors, component_id in zip(ids, adjacency, component_ids)
    ]


def random_vector_at_cosine(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_query_matches_brute_force(spark, any_corpus):
    embeddings = pq.read_table(f"{any_corpus}/embeddings.parquet").to_pydict()
    expected = brute_force_dedup(
        list(zip(embeddings["vec_id"], embeddings["embedding"]))
    )
    assert to_multiset(queries.similar_vector_groups(spark, any_corpus)) == to_multiset(
        expected
    )


def test_counts_all_edges_in_groups_larger_than_window_and_block(spark):
    rng = np.random.default_rng(1)
    centroid, vectors = rng.standard_normal(32), list(rng.standard_normal((500, 32)))
    vectors += [
        random_vector_at_cosine(centroid, rng.uniform(0.93, 1), rng) for _ in range(300)
    ]
    vectors += [random_vector_at_cosine(centroid, 0.999, rng) for _ in range(500)] + [
        centroid
    ] * 100
    for _ in range(60):
        vectors.append(random_vector_at_cosine(vectors[-1], 0.96, rng))
    rows = list(
        zip(rng.permutation(len(vectors)).tolist(), (v.tolist() for v in vectors))
    )
    groups_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), window=64, block_vectors=100
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_dedup(rows))


def test_finds_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((4_000, 64)))
    vectors += [
        random_vector_at_cosine(vectors[n], 0.9001 if n % 2 else 0.8999, rng)
        for n in range(1_000)
    ]
    groups_df = find_near_duplicate_vectors(
        table(spark, enumerate(v.tolist() for v in vectors), EMBEDDING_SCHEMA)
    )
    duplicates = groups_df.filter("NOT kept").collect()
    assert all(
        row.component_id == row.vec_id - 4_000 and row.vec_id % 2 for row in duplicates
    )
    assert len(duplicates) >= 0.98 * 500


def test_meets_recall_target_for_anisotropic_embeddings(spark):
    rng = np.random.default_rng(3)
    axis = rng.standard_normal(128)
    vectors = [random_vector_at_cosine(axis, 0.87, rng) for _ in range(2_600)]
    vectors += [random_vector_at_cosine(vectors[n], 0.9001, rng) for n in range(400)]
    rows = list(enumerate(vector.tolist() for vector in vectors))
    expected = {
        (vec_id, component_id)
        for vec_id, _, component_id, is_kept in brute_force_dedup(rows)
        if not is_kept
    }
    groups_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), window=32, recall=0.9
    )
    actual = {
        (row.vec_id, row.component_id) for row in groups_df.filter("NOT kept").collect()
    }
    assert actual <= expected
    assert len(actual) >= 0.9 * len(expected)


def test_large_group_includes_vectors_similar_to_only_a_few_members(spark):
    rng = np.random.default_rng(5)
    centroid = rng.standard_normal(64)
    vectors = [random_vector_at_cosine(centroid, 0.96, rng) for _ in range(1_500)]
    vectors += [random_vector_at_cosine(vectors[n], 0.905, rng) for n in range(200)]
    vectors += list(rng.standard_normal((2_800, 64)))
    rows = list(enumerate(vector.tolist() for vector in vectors))
    groups_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), window=16, block_vectors=400
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_dedup(rows))


def test_merges_large_groups_via_single_edge_but_not_across_dimensions(spark):
    rng = np.random.default_rng(6)

    def unit_vector_at(degrees):
        return np.pad(
            [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))], (0, 30)
        )

    vectors = [
        random_vector_at_cosine(unit_vector_at(degrees), 0.9999, rng)
        for degrees in (0, 45)
        for _ in range(200)
    ]
    vectors += [np.append(vector, 0) for vector in vectors[:100]] + [
        unit_vector_at(10),
        unit_vector_at(35),
    ]
    rows = list(enumerate(vector.tolist() for vector in vectors))
    options = {"window": 4, "passes": 2, "block_vectors": 64}
    groups_df = find_near_duplicate_vectors(
        table(spark, rows, EMBEDDING_SCHEMA), **options
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_dedup(rows))


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.inf, 1.0],
        [math.nan, 1.0],
        [-1.0, -1.0],
    ]
    rows = list(enumerate(vectors * 2, 10))
    rows += [(1, [1.0, 1.0]), (1, [1.0, 1.0]), (1, [1.0, -1.0]), (None, [1e300, 1e300])]
    rows += [
        (2, [1e-300, 1.1e-300]),
        (3, [1.0, 1.0, 0.0]),
        (None, [-1.0, 1.0]),
        (None, None),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "n_links", "copies", "kept"
    )
    assert to_multiset(find_near_duplicate_vectors(embeddings_df)) == to_multiset(
        brute_force_dedup(rows)
    )


def test_required_passes_grow_slowly_with_row_count():
    small_passes, medium_passes, large_passes = (
        estimate_required_passes(n, 0.9, 256, 0.99) for n in (0, 10**6, 10**9)
    )
    assert 1 <= small_passes < medium_passes < large_passes < 6 * medium_passes


def test_isotropic_embeddings_need_no_extra_passes(spark):
    vectors = np.random.default_rng(4).standard_normal((5_000, 64)).tolist()
    embeddings_df = table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    nodes_df = embeddings_df.selectExpr(
        "vec_id AS node", "vec_id AS digest", "embedding"
    )
    assert (
        1
        < estimate_passes_from_density(nodes_df, 0.9, 32, 0.99)
        <= estimate_required_passes(5_000, 0.9, 32, 0.99)
    )
