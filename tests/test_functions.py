"""Tests comparing column expressions with plain Python. The malformed dates and CSV records are synthetic."""

import csv
import io
import math
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions import dates, money, text
from martwright.functions.csv import decode_line, split_fields, unquote, parse_integer
from tests.support import make_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, schema, rows, column):
    return [row[0] for row in make_df(spark, schema, rows).select(column).collect()]


def check_cases(spark, data_type, cases, column):
    assert (
        dict(zip(cases, evaluate(spark, f"x {data_type}", zip(cases), column))) == cases
    )


def cents_of(amount):
    if amount is None or not math.isfinite(amount):
        return None
    cents = int(Decimal(repr(amount)).scaleb(2).to_integral_value(ROUND_HALF_UP))
    return cents if abs(cents) < 10**15 else None


def test_parse_date_accepts_only_iso_and_day_first_formats(spark):
    cases = {
        "2020-02-29": date(2020, 2, 29),
        "  29-02-2020 ": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "31-12-2099": date(2099, 12, 31),
        **dict.fromkeys(
            [
                "2021-02-30",
                "1900-02-29",
                "1899-12-31",
                "2100-01-01",
                "2020-2-9",
                "7/4/23",
                "2020-02",
            ]
        ),
        **dict.fromkeys(["2020-02-29 10:00", "2020-02-29\n", "\t2020-02-29", "", None]),
    }
    check_cases(spark, "string", cases, dates.parse_date("x"))


def test_detect_date_format(spark):
    cases = {
        None: "missing",
        "  ": "missing",
        "2020-01-31": "iso",
        "31-01-2020": "day_first",
        "31-02-2020": "invalid",
    }
    check_cases(spark, "string", cases, dates.detect_date_format("x"))


def test_period_start_is_null_for_invalid_year_or_month(spark):
    periods = [(2020, 12), (2020, 13), (2020, 0), (23, 1), (2**40, 1), (None, 1)]
    start_dates = evaluate(
        spark, "y bigint, m bigint", periods, dates.period_start("y", "m")
    )
    assert start_dates == [date(2020, 12, 1), None, None, None, None, None]


def test_months_map_to_quarters(spark):
    check_cases(
        spark,
        "int",
        {1: 1, 3: 1, 4: 2, 9: 3, 10: 4, 12: 4, None: None},
        dates.quarter_of("x"),
    )


def test_to_cents_rounds_half_away_from_zero_at_every_magnitude(spark):
    rng = random.Random(0)
    midpoints = [
        float(f"{rng.randrange(10**digits)}5e-3")
        for digits in range(1, 16)
        for _ in range(100)
    ]
    amounts = [
        amount
        for midpoint in midpoints
        for amount in (
            midpoint,
            -midpoint,
            math.nextafter(midpoint, 0),
            math.nextafter(midpoint, 1e20),
        )
    ]
    assert evaluate(spark, "x double", zip(amounts), money.to_cents("x")) == list(
        map(cents_of, amounts)
    )


@few_examples
@given(st.lists(st.floats() | st.floats(-1e13, 1e13) | st.none(), min_size=100))
def test_to_cents_matches_shortest_decimal_representation(spark, amounts):
    assert evaluate(spark, "x double", zip(amounts), money.to_cents("x")) == list(
        map(cents_of, amounts)
    )


def test_line_total_cents_is_null_on_overflow(spark):
    lines = [
        (3, 900),
        (-2, 5),
        (None, 5),
        (1, 10**15 - 1),
        (2, 5 * 10**14),
        (2**62, 4),
        (-(2**63), 1),
    ]
    amounts = evaluate(
        spark, "q bigint, c bigint", lines, money.line_total_cents("q", "c")
    )
    assert amounts == [2700, -10, None, 10**15 - 1, None, None, None]


def test_discount_matches_rounded_exact_fraction(spark):
    rng = random.Random(0)
    magnitudes = [1, 3, 20_000, 10**9, 10**15 - 1]
    prices = [
        (rng.randint(-a, a), rng.randint(-b, b))
        for a in magnitudes
        for b in magnitudes
        for _ in range(100)
    ]
    prices += [
        (1000, 900),
        (20_000, 19_999),
        (20_000, 20_001),
        (0, 5),
        (1, -999_999),
        (1, -999_998),
    ]

    def compute_expected_discount(list_cents, sale_cents):
        if list_cents == 0:
            return None
        exact_basis_points = Fraction(list_cents - sale_cents, list_cents) * 10_000
        rounded_abs = math.floor(abs(exact_basis_points) + Fraction(1, 2))
        return (
            Decimal(rounded_abs if exact_basis_points > 0 else -rounded_abs).scaleb(-4)
            if rounded_abs < 10**10
            else None
        )

    actual = evaluate(spark, "a bigint, b bigint", prices, money.discount("a", "b"))
    assert actual == [compute_expected_discount(*pair) for pair in prices]


def test_sum_cents_supports_totals_beyond_64_bits(spark):
    cents = [10**15 - 1] * 20_000 + [-123_456_789_012, -1, None]
    expected = Decimal(sum(filter(None, cents))).scaleb(-2)
    assert evaluate(spark, "x bigint", zip(cents), money.sum_cents("x")) == [expected]
    assert evaluate(spark, "x bigint", [(None,)], money.sum_cents("x")) == [None]


def test_full_name_skips_missing_parts(spark):
    parts = [("A", "B"), ("", "B"), ("A", None), ("", None), (" ", "B")]
    assert evaluate(spark, "a string, b string", parts, text.full_name("a", "b")) == [
        "A B",
        "B",
        "A",
        None,
        "  B",
    ]


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," é📦', max_size=5), min_size=2, max_size=5), min_size=50
    )
)
def test_fields_round_trip_through_standard_csv_writer(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = zip(buffer.getvalue().splitlines())
    assert (
        evaluate(spark, "x string", lines, F.transform(split_fields("x"), unquote))
        == records
    )


def test_split_fields_returns_empty_array_for_malformed_quoting(spark):
    cases = {
        '1,"a': [],
        '1,"a"b': [],
        '"a" ,1': [],
        '"a""': [],
        'a"b, "c"': ['a"b', ' "c"'],
        ",": ["", ""],
    }
    check_cases(spark, "string", cases, split_fields("x"))


def test_split_fields_handles_very_long_records(spark):
    line = '"' + 'a"",' * 100_000 + '"' + ",x" * 100_000
    assert evaluate(spark, "x string", [(line,)], F.size(split_fields("x"))) == [
        100_001
    ]


def test_parse_integer(spark):
    cases = {"7": 7, " -3 ": -3, "+007.00": 7, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(
        [
            "7.5",
            "7.",
            ".0",
            "",
            " ",
            "x",
            "1e3",
            "1 200",
            "0" * 19,
            "\t7",
            "7\n",
            "٧",
            None,
        ]
    )
    check_cases(spark, "string", cases, parse_integer("x"))


def test_decode_line_matches_python_decoding(spark):
    lines = [
        b"Caf\xe9,1",
        "Café 📦".encode(),
        b"\xf0\x9f\x93,",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"",
    ]
    for encoding in ("UTF-8", "ISO-8859-1"):
        cases = {line: line.decode(encoding, "replace") for line in lines}
        check_cases(spark, "binary", cases, decode_line("x", encoding))
