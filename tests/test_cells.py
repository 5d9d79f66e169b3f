"""Tests for parsing raw field values."""

import re
import sys
import unicodedata

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linernotes.functions import dates, lists, numbers, text
from linernotes.operators.columns import create_small_df
from linernotes.plans.staging import stage_valid_tracks
from linernotes.schemas import TRACKS
from tests.compare import to_sorted_tuples
from tests.records import create_dataset_df, track

INFINITY = float("inf")

CASES = {
    numbers.leading_integer: {
        "12": 12,
        "12.9": 12,
        "1e3": 1,
        " \t+7 stars": 7,
        "\N{ZERO WIDTH NO-BREAK SPACE}-3": -3,
        "0x1A": 0,
        "3000000000": 3_000_000_000,
        str(2**63): None,
        "\x0112": None,
        "\N{ARABIC-INDIC DIGIT TWO}": None,
        ".5": None,
        "- 1": None,
        "": None,
        None: None,
    },
    numbers.leading_number: {
        "-5.5 dB": -5.5,
        ".5": 0.5,
        "5.": 5.0,
        "6e-1": 0.6,
        "1e": 1.0,
        "2f": 2.0,
        "0x1p3": 0.0,
        "1e999": INFINITY,
        "-Infinity and beyond": -INFINITY,
        "inf": None,
        "-NaN": None,
        ".": None,
    },
    dates.date_numbers: {
        "1987-06-05": [1987, 6, 5],
        " 1987 ": [1987],
        "": [None],
        "1987-": [1987, None],
        "32768-+1": [None, None],
        "1987/06/05": [None],
    },
    lists.credit_items: {
        "['a', 'b']": ["a", "b"],
        "[]": [""],
        "": [""],
        "[\"d'Or\",\t'x, y',]": ['"dOr"', "x", "y", ""],
    },
    lists.genre_items: {
        "['dance pop', \"children's music\"]": ["dance pop", "children's music"],
        "[ 'a, b' ,'' ]": ["a, b"],
        "[]": [],
        "[rock  pop]": ["rock", "pop"],
        "['a b',]": ["'a", "b',"],
        "['a b']\n": ["'a", "b'"],
    },
    lists.genre_tokens: {
        "['a b', 'c']": ["'a", "b',", "'c'"],
        "[]": [""],
        "]x[ [y]": ["x", "[y]"],
    },
    text.plain_name: {"\N{EM SPACE}Die  ÄRA\n": "die  ära"},
}


def read(spark, parser, values):
    df = create_small_df(spark, [(value,) for value in values], "cell string")
    return dict(df.select("cell", parser(F.col("cell"))).collect())


@pytest.mark.parametrize("function", CASES)
def test_parses_known_values(spark, function):
    assert read(spark, function, CASES[function]) == CASES[function]


def test_medium_danceability_bounds_are_inclusive(spark):
    expected = {
        "0.601": "High",
        "Infinity": "High",
        "0.6": "Medium",
        "0.5": "Medium",
        "0.499": "Low",
        "NaN": "Low",
    }
    assert (
        read(
            spark,
            lambda column: numbers.danceability_label(numbers.leading_number(column)),
            expected,
        )
        == expected
    )


def test_whitespace_includes_all_unicode_separators():
    separators = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)).startswith("Z")
    }
    assert set(text.WHITE_SPACE) == separators | set(
        "\t\n\v\f\r\N{ZERO WIDTH NO-BREAK SPACE}"
    )


_CHARACTERS = "0019--+..eExXpfd ,\x00\x7f\N{FULLWIDTH DIGIT ONE}"
_FRAGMENTS = st.sampled_from([*_CHARACTERS, "2147483648", "Infinity", "inf", "NaN"])


@given(
    st.lists(st.lists(_FRAGMENTS, max_size=5).map("".join), min_size=150, max_size=150)
)
def test_fast_path_cast_matches_regex_parsing(spark, values):
    def parse_with_regex(pattern, convert):
        return {
            value: (match := re.match(pattern, value)) and convert(match[0])
            for value in values
        }

    number_pattern = r" *[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)"
    assert read(spark, numbers.leading_number, values) == parse_with_regex(
        number_pattern, float
    )
    assert read(
        spark, lambda column: numbers.leading_integer(column, "double"), values
    ) == parse_with_regex(r" *[+-]?[0-9]+", float)


_INTEGERS = st.from_regex(r"-?[0-9]{1,10}(\.0)?", fullmatch=True)
_FRACTIONS = st.from_regex(
    r"-?[0-9]{1,6}(\.[0-9]{1,11})?(e-[0-9]|e-1[0-9])?", fullmatch=True
)


@given(st.lists(st.tuples(_INTEGERS, _FRACTIONS), min_size=80, max_size=80))
def test_fast_path_and_fallback_parse_records_identically(spark, values):
    def stage_records(**overrides):
        records = [
            track("t", popularity=integer, tempo=fraction, **overrides)
            for integer, fraction in values
        ]
        return to_sorted_tuples(
            stage_valid_tracks(create_dataset_df(spark, "raw_tracks", records)).select(
                "record_no", *TRACKS.names
            )
        )

    assert stage_records() == stage_records(key="1 makes every record unusual")


def test_long_list_does_not_overflow_stack(spark):
    genres = [f"genre {number}" for number in range(50_000)]
    assert read(spark, lists.genre_items, [str(genres)]) == {str(genres): genres}
