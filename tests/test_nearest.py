"""Tests for nearest-neighbor search on token sets against a brute-force comparison."""

import random

import pytest

from linernotes.operators import nearest
from linernotes.storage.scratch import materialize_all
from tests.helpers import to_multiset, count_shuffled_or_stored_rows


def materialize_token_sets(spark, token_type, *datasets):
    schema = f"item struct<owner: bigint, n: bigint>, tokens array<{token_type}>"
    return materialize_all(*(spark.createDataFrame(rows, schema) for rows in datasets))


@pytest.mark.parametrize("within", ["owner", None])
def test_finds_all_nearest_neighbors_across_blocks(spark, monkeypatch, within):
    rng = random.Random(8)

    def make_row(n):
        owner = rng.choice([0, 0, None, rng.randrange(40)])
        return (owner, n), rng.sample("abcdefghijklmnopqrstuvwxyz", rng.randint(0, 7))

    left = [make_row(n) for n in range(200)]
    right = [make_row(n) for n in range(400)]
    expected = []
    for item, tokens in left:
        scores = {
            candidate: len({*tokens} & {*candidate_tokens})
            / len({*tokens, *candidate_tokens})
            for candidate, candidate_tokens in right
            if {*tokens} & {*candidate_tokens}
            and (not within or item[0] == candidate[0] is not None)
        }
        best_score = max(scores.values(), default=None)
        expected += [
            (item, best_score, candidate)
            for candidate, score in scores.items()
            if score == best_score
        ]
    monkeypatch.setattr(nearest, "BLOCK_TOKENS", 30)
    matches_df = nearest.nearest_sets(
        *materialize_token_sets(spark, "string", left, right), within
    )
    assert to_multiset(matches_df) == to_multiset(expected)


def test_search_does_not_shuffle_all_pairs_of_dissimilar_sets(spark):
    rng = random.Random(9)
    rows = [((0, n), rng.sample(range(300), rng.randint(10, 30))) for n in range(3_000)]
    left, right = materialize_token_sets(spark, "bigint", rows[:1_000], rows[1_000:])
    assert (
        len(rows)
        < count_shuffled_or_stored_rows(lambda: nearest.nearest_sets(left, right))
        < 20 * len(rows)
    )
