"""Tests for strict string parsing, whitespace trimming and exact rounding."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from storyhour.functions.parsing import read_day, read_flag, read_integer, read_time
from storyhour.functions.rounding import rounded_quotient, scaled_quotient
from storyhour.functions.text import WHITE_SPACE, book_key, is_blank, trimmed


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn("text")).collect())


def test_read_time_preserves_wall_clock_time(spark):
    expected = {
        "2024-01-31T22:30:00-05:00": datetime(2024, 1, 31, 22, 30),
        "2024-01-31T22:30:00Z": datetime(2024, 1, 31, 22, 30),
        "2024-02-29T00:00:00.5": datetime(2024, 2, 29, 0, 0, 0, 500_000),
        "2024-03-10T02:30:00.000001+14:00": datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    assert apply_to_texts(spark, read_time, expected) == expected


def test_read_time_returns_null_for_invalid_timestamps(spark):
    texts = [None, "", "now", "2024-03-01", "2024-03-01T10:00", "2024-03-01 10:00:00"]
    texts += ["2023-02-29T10:00:00", "2024-03-01T24:00:00", "2024-03-01T10:00:60"]
    texts += [
        "2024-03-01T10:00:00.",
        "2024-03-01T10:00:00.1234567",
        "2024-03-01T10:00:00z",
    ]
    texts += [
        " 2024-03-01T10:00:00",
        "2024-03-01T10:00:00\n",
        "2024-03-01T10:00:00+0500",
    ]
    assert apply_to_texts(spark, read_time, texts) == dict.fromkeys(texts)


def test_read_day_requires_valid_full_iso_date(spark):
    invalid = [
        "2023-02-29",
        "2024-3-1",
        "2024-03",
        " 2024-03-01",
        "2024-03-01T",
        "0000-01-01",
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert apply_to_texts(spark, read_day, expected) == expected


def test_read_integer_accepts_only_sign_and_ascii_digits_within_int32(spark):
    invalid = [
        "2147483648",
        "12.5",
        "12.0",
        " 7",
        "7\n",
        "1e2",
        "NaN",
        "",
        "-",
        "\u0663",
        None,
    ]
    expected = {"+12": 12, "007": 7, "-2147483648": -(2**31), **dict.fromkeys(invalid)}
    assert apply_to_texts(spark, read_integer, expected) == expected


def test_read_flag_accepts_three_literals_per_boolean_value(spark):
    expected = {
        **dict.fromkeys(["true", "TRUE", "t", "1"], True),
        **dict.fromkeys(["False", "F", "0"], False),
        **dict.fromkeys(["yes", "n", " true", "true\n", "10", "", None]),
    }
    assert apply_to_texts(spark, read_flag, expected) == expected


def test_whitespace_includes_separators_except_non_breaking_spaces():
    separators = {
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code))[0] == "Z"
    }
    controls = set("\t\n\v\f\r\x1c\x1d\x1e\x1f")
    assert list(WHITE_SPACE) == sorted(
        controls | separators - set("\u00a0\u2007\u202f")
    )


def test_trimming_preserves_inner_and_non_breaking_spaces(spark):
    expected = {
        f"{WHITE_SPACE}a  b{WHITE_SPACE}": "a  b",
        " \u00a0": "\u00a0",
        WHITE_SPACE: "",
    }
    assert apply_to_texts(spark, trimmed, expected) == expected
    expected_blank = {
        "": True,
        WHITE_SPACE: True,
        "\u00a0": False,
        " a ": False,
        None: None,
    }
    assert apply_to_texts(spark, is_blank, expected_blank) == expected_blank


def test_book_key_ignores_case_and_padding_but_not_unicode_form(spark):
    keys = apply_to_texts(
        spark, book_key, ["Matilda", "\tMATILDA\u3000", "Émile", "émile", "E\u0301mile"]
    )
    assert (
        keys["Matilda"] == keys["\tMATILDA\u3000"] == "91F2B7DFD8FC3D900133C356F92C4E20"
    )
    assert keys["Émile"] == keys["émile"] != keys["E\u0301mile"]


def test_ties_round_away_from_zero(spark):
    df = spark.createDataFrame(
        [(41, 40), (-41, 40), (1, 3), (1, 0), (None, 2)], "p int, q int"
    )
    rounded = [row[0] for row in df.select(rounded_quotient("p", "q", 2)).collect()]
    assert rounded == [1.03, -1.03, 0.33, None, None]


@settings(max_examples=8, deadline=None, database=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(-(10**16), 10**16), st.integers(1, 10**15)),
        min_size=50,
        max_size=200,
    )
)
def test_scaled_quotient_matches_exact_fraction_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "p long, q long")
    for p, q, hundredths in df.withColumn(
        "rounded", scaled_quotient("p", "q", 2)
    ).collect():
        magnitude = int(abs(Fraction(100 * p, q)) + Fraction(1, 2))
        assert hundredths == (magnitude if p >= 0 else -magnitude)
