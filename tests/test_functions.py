"""Tests for column expressions, using hand-computed cases and Python reference implementations on generated text."""

import datetime
import itertools
import math
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, to_date, transform

from brickbeta.functions import months, numeric, text
from brickbeta.functions.aggregates import pearson
from tests.awkward_tables import INVALID_NUMBERS, EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import INF, NAN, day, frame, parse_timestamp

WHITE_SPACE = " \t\n\x0b\x0c\r"


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, list(enumerate(values)), f"position int, value {data_type}")
    return [
        row[1]
        for row in sorted(
            df.repartition(1).select("position", column_fn(col("value"))).collect()
        )
    ]


def python_double(field):
    field = field.strip(WHITE_SPACE)
    is_decimal = re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", field
    )
    return float(field) if is_decimal and math.isfinite(float(field)) else None


def python_volume(field):
    if python_double(field) is None:
        return None
    volume = Decimal(field.strip(WHITE_SPACE))
    return int(volume) if -(2**63) <= volume < 2**63 and volume == int(volume) else None


def python_date(field):
    match = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", field.strip(WHITE_SPACE))
    try:
        return match and datetime.date(*map(int, match.groups()))
    except ValueError:
        return None


def test_number_parsing_matches_python_on_all_short_strings(spark):
    fields = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("015.e-+ d", repeat=length)
    ]
    fields += INVALID_NUMBERS + EDGE_CASE_NUMBERS
    assert evaluate(spark, text.parse_double, fields) == [
        python_double(field) for field in fields
    ]
    assert evaluate(spark, text.parse_volume, fields) == [
        python_volume(field) for field in fields
    ]


def test_volume_parsing_is_exact_at_int64_bounds(spark):
    fields = [
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808.00",
        "9007199254740993",
        "1e18",
    ]
    fields += [
        "100.0000000000000000000000001",
        "0.99999999999999999999",
        "1e-400",
        "0e999999",
        "1e-999999",
        "1e308",
    ]
    assert evaluate(spark, text.parse_volume, fields) == [
        python_volume(field) for field in fields
    ]


def test_date_parsing_matches_python_on_two_character_mutations(spark):
    fields = list(EDGE_CASE_DATES)
    for (i, j), replacements in itertools.product(
        itertools.combinations(range(10), 2), itertools.product("09 -+T:", repeat=2)
    ):
        chars = list("2000-02-29")
        chars[i], chars[j] = replacements
        fields.append("".join(chars))
    expected = [python_date(field) for field in fields]
    assert evaluate(spark, text.parse_date, fields) == expected
    assert (
        evaluate(spark, lambda field: to_date(text.parse_timestamp(field)), fields)
        == expected
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=12), min_size=200, max_size=200))
def test_parsers_handle_arbitrary_text(spark, fields):
    def parse_all(field):
        return struct(
            text.parse_double(field), text.parse_date(field), text.code_point_sum(field)
        )

    expected = [
        (python_double(field), python_date(field), sum(map(ord, field)))
        for field in fields
    ]
    assert [tuple(row) for row in evaluate(spark, parse_all, fields)] == expected


def test_timestamp_parsing_ignores_utc_offsets_and_invalid_times(spark):
    fields = [
        "2000-01-31 23:00:00-05:00",
        "2000-01-31 24:00:00",
        "2000-01-31T10:00:00",
        "2000-10-08 00:30:00",
        "x",
    ]
    expected = [
        "2000-01-31 23:00",
        "2000-01-31",
        "2000-01-31",
        "2000-10-08 00:30",
        None,
    ]
    assert evaluate(spark, text.parse_timestamp, fields) == [
        parse_timestamp(timestamp) for timestamp in expected
    ]


def test_parses_dates_with_custom_format(spark):
    parsed = evaluate(
        spark,
        lambda field: text.parse_date(field, "dd/MM/yyyy"),
        [" 31/01/2000", "31/02/2000"],
    )
    assert parsed == [day("2000-01-31"), None]


def test_splitting_keeps_empty_fields(spark):
    assert evaluate(spark, text.split_fields, ["a,,", '"a,b"']) == [
        ["a", "", ""],
        ['"a', 'b"'],
    ]
    assert evaluate(spark, lambda line: text.split_fields(line, "|"), ["a|b"]) == [
        ["a", "b"]
    ]


def test_quoted_fields(spark):
    lines = [',"a,b",', ' "say ""hi""" ,x', 'a"b"c,""', '"' + 'x""' * 20_000 + '"']
    fields = evaluate(
        spark,
        lambda line: transform(text.split_quoted_fields(line), text.unquoted),
        lines,
    )
    assert fields == [
        ["", "a,b", ""],
        ['say "hi"', "x"],
        ['a"b"c', ""],
        ['x"' * 20_000],
    ]


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [True, False, False]),
        ({"ignore_case": True}, [True, True, False]),
        ({"ignore_case": True, "contains": True}, [True, True, True]),
    ],
)
def test_token_matching(spark, options, expected):
    fields = [" Date\r", "DATE", "Record_Date"]
    assert (
        evaluate(
            spark,
            lambda field: text.matches_token(field, ["Date", "Ticker"], **options),
            fields,
        )
        == expected
    )


def test_ticker_rules(spark):
    filenames = ["BRK.B.csv", "A.csv.bak", "plain"]
    assert evaluate(spark, text.file_stem, filenames) == ["BRK.B", "A.bak", "plain"]
    assert evaluate(
        spark, lambda filename: text.file_stem(filename, "first_dot"), filenames
    ) == ["BRK", "A", "plain"]
    with pytest.raises(ValueError, match="Unknown ticker rule"):
        text.file_stem(lit(""), "last_dot")


def test_month_prefix_is_not_validated(spark):
    assert evaluate(
        spark, text.month_prefix, ["2000-13-01", " 2000-1 ", "révisé!!"]
    ) == ["2000-13", None, "révisé!"]


def test_fixed_point_formatting(spark):
    assert evaluate(spark, text.format_fixed, [0.12345678, -1.0, None], "double") == [
        "0.123457",
        "-1.000000",
        None,
    ]


def test_month_labels_round_trip(spark):
    def round_trip(timestamp):
        return months.parse_month(months.month_label(months.month_start(timestamp)))

    timestamps = [
        parse_timestamp("2000-01-31 23:59:59.999999"),
        parse_timestamp("2000-10-08 00:30"),
        None,
    ]
    assert evaluate(spark, round_trip, timestamps, "timestamp_ntz") == [
        day("2000-01-01"),
        day("2000-10-01"),
        None,
    ]


def test_non_finite_values_and_zero_divisors_return_null(spark):
    assert evaluate(spark, numeric.finite, [NAN, INF, -INF, -1.0, None], "double") == [
        None,
        None,
        None,
        -1.0,
        None,
    ]
    changes = evaluate(
        spark,
        lambda prev: numeric.relative_change(lit(3), prev, 100),
        [2.0, 0.0, -0.0],
        "double",
    )
    assert changes == [50.0, None, None]


def test_p_values_retain_precision_for_extreme_z_scores(spark):
    z_scores = [0.0, -0.3, 1.96, -6.0, 30.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(
        spark, numeric.two_sided_p_value, z_scores, "double"
    ) == pytest.approx(expected, rel=1e-11, abs=0)


def test_pearson_returns_null_for_near_zero_variance(spark):
    df = frame(spark, [(0.0, 1.0), (1e-16, 2.0), (2e-16, 3.0)], "x double, y double")
    assert tuple(df.agg(pearson("x", "y"), pearson("y", "y")).first()) == (
        None,
        pytest.approx(1),
    )
