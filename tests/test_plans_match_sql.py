"""Tests that every plan with an exact result matches its reference SQL."""

import pytest

from linernotes.plans.plain_sql import plain_sql
from linernotes.plans.registry import all_plans
from tests.helpers import to_multiset, get_executed_plan, run_sql, get_sql_dtypes

PLANS = all_plans()
PLANS_WITH_REFERENCE_SQL = [name for name in PLANS if plain_sql(name)]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_plan_matches_reference_sql(spark, any_dir, name):
    sql = plain_sql(name)
    _, expected = run_sql(any_dir, sql)
    result = PLANS[name](spark, any_dir)
    assert result.dtypes == get_sql_dtypes(any_dir, sql)
    assert to_multiset(result) == to_multiset(expected)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_executed_plan(result)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "artist_genders",
        "artists_by_area_gender",
        "artists_by_debut",
        "artists_by_lifespan",
        "commonest_titles",
        "long_place_names",
        "long_recordings",
        "places_in_area",
        "recent_artist_recordings",
        "release_languages",
        "top_album_artists",
        "top_recording_artists",
        "top_start_cities",
    ],
)
def test_report_row_order_matches_reference_sql(spark, sample_dir, name):
    _, expected = run_sql(sample_dir, plain_sql(name))
    assert expected
    assert PLANS[name](spark, sample_dir).collect() == expected
