from __future__ import annotations

import math
import sys
from datetime import date, datetime
from random import Random

import pytest

from panelwatch.functions import calendar
from panelwatch.functions.numbers import format_fixed_point, safe_divide
from panelwatch.functions.sql import literal, quoted
from tests.support import INF, NAN, make_df, collect_rows


def evaluate(spark, *expressions: str) -> tuple:
    return collect_rows(
        spark.range(1).selectExpr(
            *(f"{expr} AS c{n}" for n, expr in enumerate(expressions))
        )
    )[0]


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_format_fixed_point_matches_python_formatting(spark, decimals):
    rng = Random(0)
    near_ties = [n / 1000 for n in range(-3000, 3000, 5)]
    mixed_magnitudes = [
        rng.uniform(-9, 9) * 10 ** rng.randint(-5, 36) for _ in range(3000)
    ]
    large_values = [rng.uniform(-9, 9) * 10.0**exponent for exponent in range(37, 308)]
    near_powers_of_two = [
        math.nextafter(2.0**power, toward)
        for power in range(62, 1024, 7)
        for toward in (0, 2.0**power)
    ]
    extremes = [-3.4028234663852886e38, sys.float_info.max, INF, -INF]
    values = [
        *near_ties,
        *mixed_magnitudes,
        *large_values,
        *near_powers_of_two,
        *extremes,
        -0.0,
        2.0**46 + 63 / 64,
        1e15 + 0.125,
    ]
    formatted_df = make_df(spark, [{"x": x} for x in values], "x double").selectExpr(
        "x", format_fixed_point("x", decimals)
    )
    assert [
        (x, text)
        for x, text in collect_rows(formatted_df)
        if text != f"{x:.{decimals}f}"
    ] == []


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_safe_divide_preserves_infinity_and_returns_null_when_undefined(
    spark, settings, ansi
):
    settings({"spark.sql.ansi.enabled": ansi})
    pairs = [
        (3.0, 2.0),
        (1.0, 0.0),
        (-1.0, 0.0),
        (1.0, -0.0),
        (0.0, 0.0),
        (INF, INF),
        (NAN, 1.0),
        (1.0, INF),
    ]
    actual = evaluate(
        spark,
        *(safe_divide(literal(a), literal(b)) for a, b in pairs),
        safe_divide("1D", "double(NULL)"),
    )
    assert actual == (1.5, INF, -INF, INF, None, None, None, 0.0, None)


def test_literals_and_identifiers_escape_special_characters(spark):
    values = (
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "${spark.master}",
        0.1,
        -INF,
        date(2024, 2, 29),
    )
    assert evaluate(spark, *map(literal, values)) == values
    assert spark.range(1).selectExpr(f"id AS {quoted('a `b`.c')}").columns == [
        "a `b`.c"
    ]


def test_converts_quarter_indexes_and_dates_to_quarters(spark):
    next_quarter = calendar.index_to_quarter(
        calendar.quarter_to_index("'0999Q4'") + " + 1"
    )
    assert evaluate(spark, next_quarter, calendar.quarter_of("DATE '2023-04-01'")) == (
        "1000Q1",
        "2023Q2",
    )


def test_is_valid_quarter_requires_exact_format(spark):
    texts = ["2024Q1", "2024Q5", "2024q1", "2024Q1\n", " 2024Q1", "٢٠٢٤Q1", "12024Q1"]
    assert evaluate(
        spark, *(calendar.is_valid_quarter(literal(text)) for text in texts)
    ) == (True, *[False] * 6)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_local_times_are_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    dst_gap_time = calendar.to_local_time(
        literal(datetime(2024, 3, 10, 7, 30, 0, 1)), "-300"
    )
    assert evaluate(
        spark,
        dst_gap_time,
        calendar.hour_start(dst_gap_time),
        calendar.ceil_to_date(dst_gap_time),
        calendar.ceil_to_date(literal(datetime(2024, 3, 10))),
    ) == (
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 3, 10, 2),
        date(2024, 3, 11),
        date(2024, 3, 10),
    )
