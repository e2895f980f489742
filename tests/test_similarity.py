"""Tests that the Jaccard join returns exactly the same pairs as a brute-force comparison."""

import random

import pytest

from linernotes.operators import similarity
from linernotes.operators.joins import fanout_join
from tests.helpers import to_multiset


def generate_similar_sets(seed):
    """Generate variants of fixed base sets, with sizes above and below the large-set threshold."""
    base_rng = random.Random(0)
    rng = random.Random(seed)
    sets = []
    for size in [0, 1, 1, 2, 2, 3, 7, 10, 10, 17, 40, 55, 63, 64, 65, 80, 92, 200] * 3:
        base = base_rng.sample(range(4 if size < 4 else 300), size)
        for _ in range(3):
            subset = rng.sample(base, size - rng.randint(0, (size + 2) // 4))
            sets.append(
                sorted({*subset, *rng.sample(range(300), rng.randint(0, size // 8))})
            )
    return list(enumerate(sets))


@pytest.mark.parametrize(
    ("threshold", "ranked_tokens"), [(0.7, 1_000), (0.7, 20), (0.3, 1_000), (1, 1_000)]
)
def test_jaccard_join_is_exact(spark, monkeypatch, threshold, ranked_tokens):
    monkeypatch.setattr(similarity, "RANKED_TOKENS", ranked_tokens)
    left = generate_similar_sets(1)
    right = generate_similar_sets(2)
    all_pairs = [
        (i, j, len({*a} & {*b}) / len({*a, *b}))
        for i, a in left
        for j, b in right
        if a or b
    ]
    expected = [pair for pair in all_pairs if pair[2] >= threshold]
    dfs = (
        spark.createDataFrame(side, "item int, tokens array<int>")
        for side in (left, right)
    )
    assert expected
    assert to_multiset(similarity.jaccard_join(*dfs, threshold)) == to_multiset(
        expected
    )


def test_jaccard_join_prunes_candidates_sharing_only_frequent_tokens(
    spark, monkeypatch
):
    candidate_counts = []

    def spy_fanout_join(*args):
        pairs = fanout_join(*args)
        candidate_counts.append(pairs.count())
        return pairs

    def create_sets_df(start_id):
        sets = [
            (n, [*range(12), *range(5 * n, 5 * n + 5)])
            for n in range(start_id, start_id + 300)
        ]
        return spark.createDataFrame(sets, "item int, tokens array<int>")

    monkeypatch.setattr(similarity, "fanout_join", spy_fanout_join)
    assert similarity.jaccard_join(
        create_sets_df(100), create_sets_df(399), 0.7
    ).collect() == [(399, 399, 1.0)]
    assert candidate_counts[0] < 50
