"""Tests for column expressions using synthetic edge cases."""

import re
import uuid
from datetime import date
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linernotes.functions import cells, temporal, text, urls
from linernotes.functions.geo import parse_point
from linernotes.functions.keys import surrogate_key
from tests.helpers import evaluate_expression

CASES = {
    cells.null_if_token: {
        "\\N": None,
        " \\N": " \\N",
        "a\\Nb": "a\\Nb",
        "": "",
        "nan": "nan",
    },
    cells.safe_integer: {
        "0": 0,
        "007": 7,
        " +7\t": 7,
        "-9223372036854775808": -(2**63),
        "0" * 30 + "1": 1,
        **dict.fromkeys(
            [None, "", " ", "\\N", "-", "1.5", "1e3", "1_000", "0x1F", "7L", "1 2"]
        ),
        **dict.fromkeys(["9223372036854775808", "٣", "\x017", "\xa07"]),
    },
    cells.is_unreadable_integer: {
        **dict.fromkeys([None, "", "\\N", " 7 "], False),
        **dict.fromkeys([" ", "1.5", "9" * 20], True),
    },
    cells.flag: {
        **{"t": True, "True": True, "f": False, "False": False},
        **dict.fromkeys([None, "", "\\N", "T", "true", "f "]),
    },
    temporal.seconds_since_midnight: {
        **{"00:00": 0, "20:30": 73_800, "23:59:59": 86_399},
        **dict.fromkeys(
            [None, "24:00:00", "9:30", "20:60", " 20:30", "20:30\n", "20:30:5"]
        ),
    },
    parse_point: {
        **{"(1.5,-2)": (1.5, -2.0), "( -90 , 180 )": (-90.0, 180.0)},
        **dict.fromkeys(
            [None, "(90.01,0)", "(0,-181)", "(1 2)", "(.5,1)", "(1e1,1)", "(1,2) "]
        ),
    },
    text.title_key: {
        " Blue  Hour (Live) (2)(x) ": "blue  hour",
        "Blue (Hour) Again": "blue (hour) again",
        "Blue (a (b))": "blue (a (b))",
        "Blue (a (b)": "blue (a",
        "(live)": "",
        "Été" + " (x)" * 20_000: "été",
    },
    text.trigram_set: {
        " A  bC ": ["a b", " bc"],
        "aaaa": ["aaa"],
        "ab": [],
        "a🎸\nb": ["a🎸\n", "🎸\nb"],
    },
    urls.slug: {
        "Café & Noir": "cafenoir",
        "Café-Noir": "cafenoir",
        "Синий час": "синийчас",
    },
    urls.site_name: {
        "HTTP://WWW.Blue-Hour.example/x": "blue-hour",
        "a.example": "a",
        "x": "",
    },
    urls.path_segments: {
        "https://a.example/Artist//Caf%C3%A9.html?q=/x#/y": ["artist", "café"],
        "https://a.example/100%/": ["100%"],
        "https://a.example": [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert (
        evaluate_expression(spark, function(F.col("text")), CASES[function])
        == CASES[function]
    )


def test_strict_integer_accepts_missing_values_and_raises_on_invalid_input(spark):
    strict_expr = cells.strict_integer(F.col("text"), "length")
    expected = {None: None, "": None, "\\N": None, "0": 0}
    assert evaluate_expression(spark, strict_expr, expected) == expected
    with pytest.raises(PySparkException, match="length is not an integer: '1.5'"):
        evaluate_expression(spark, strict_expr, ["1.5"])


def test_date_from_parts_returns_proleptic_gregorian_date_or_null(spark):
    expected = {
        (20, 2, 29): date(2020, 2, 29),
        (21, 1, 1): date(1921, 1, 1),
        (0, 2, 29): date(2000, 2, 29),
        (1582, 10, 10): date(1582, 10, 10),
        (9999, 12, 31): date(9999, 12, 31),
        **dict.fromkeys(
            [(1900, 2, 29), (2019, 4, 31), (999, 1, 1), (-1, 1, 1), (2019, 13, 1)]
        ),
        **dict.fromkeys([(2019, None, 1), (2**63 - 1, 1, 1)]),
        **dict.fromkeys([(2019, 1, 2**32 + 1), (2019, 1, -(2**63))]),
    }
    df = spark.createDataFrame(list(expected), "y bigint, m bigint, d bigint")
    date_expr = temporal.date_from_parts(
        temporal.expand_two_digit_year(df.y, 20), df.m, df.d
    )
    assert {row[:3]: row[3] for row in df.select("*", date_expr).collect()} == expected


def test_surrogate_keys_are_unique_uuids_independent_of_partitioning(spark):
    def generate_keys(n_partitions):
        df = spark.range(400, numPartitions=n_partitions)
        key = surrogate_key("table", F.floor(df.id / 20), df.id % 20)
        return dict(df.select("id", key).collect())

    assert generate_keys(1) == generate_keys(7)
    assert {str(uuid.UUID(key)) for key in generate_keys(1).values()} == set(
        generate_keys(1).values()
    )
    assert len(set(generate_keys(1).values())) == 400


def test_safe_integer_matches_reference_regex_on_short_strings(spark):
    alphabet = "09+-./: \t\x0b\x00\x1f\x7f\x85٣"
    values = ["".join(chars) for n in range(5) for chars in product(alphabet, repeat=n)]
    pattern = re.compile(r"\s*[+-]?[0-9]+\s*", re.ASCII)
    expected = {
        value: int(value) if pattern.fullmatch(value) else None for value in values
    }
    assert (
        evaluate_expression(spark, cells.safe_integer(F.col("text")), values)
        == expected
    )
