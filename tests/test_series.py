"""Compare Series window operations with plain Python results, both unsegmented and at several segment sizes."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest

from panelwatch.operators import segments
from panelwatch.operators.series import Series
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "id long, entity string, period string, value double"


def build_rows() -> list[dict]:
    """Generate rows with long runs of equal values and nulls, a hot key within a hot entity, and random IDs."""
    rng, rows = Random(3), []
    for entity, length in [
        ("hot", 300),
        (None, 60),
        ("mid", 9),
        ("short", 3),
        ("single", 1),
    ]:
        periods = rng.choices(["a", "b", "c", None], [1, 8, 1, 1], k=length)
        entity_rows = [
            {"id": rng.getrandbits(63) - 2**62, "entity": entity, "period": period}
            for period in periods
        ]
        value = None
        for row in sorted(
            entity_rows,
            key=lambda row: (row["period"] is None, row["period"] or "", row["id"]),
        ):
            if rng.random() < 0.2:
                value = rng.choice([None, 1.0, 2.0, 5.0])
            rows.append({**row, "value": value})
    return rows


ROWS = build_rows()
HISTORIES = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row["entity"])]


@pytest.fixture(params=[1, 5, 40, 1000])
def series(spark, settings, request):
    settings({segments.SEGMENT_ROWS_SETTING: request.param})
    shuffled_df = make_df(spark, Random(4).sample(ROWS, len(ROWS)), SCHEMA)
    result = Series.of(shuffled_df, ["entity"], ["period", "id"])
    assert (result.cut_rows is None) == (request.param == 1000)
    return result


def assert_per_entity(result: Series, columns: list[str], compute_expected) -> None:
    """Check ``columns`` against ``compute_expected``, which maps an entity's ordered values to one tuple per row."""
    expected = [
        (row["id"], *expected_values)
        for rows in HISTORIES
        for row, expected_values in zip(
            rows, compute_expected([row["value"] for row in rows]), strict=True
        )
    ]
    assert_same_rows(collect_rows(result.rows, "id", *columns), expected)


def test_forward_fill(series):
    def compute_expected(values):
        filled = list(
            accumulate(values, lambda last, value: last if value is None else value)
        )
        return zip(filled, [None] * 4 + filled, strict=False)

    assert_per_entity(
        series.filled("value", now=0, before=4), ["now", "before"], compute_expected
    )


def test_lag_and_lead(series):
    shifted = series.widened(series.shifted(4, earlier="value").rows).shifted(
        -2, later="value"
    )
    assert_per_entity(
        shifted,
        ["earlier", "later"],
        lambda v: zip([None] * 4 + v, (v + [None] * 2)[2:], strict=False),
    )


def test_run_numbers_and_lengths(series):
    def compute_expected(values):
        lengths = [
            len(list(run))
            for _, run in groupby(
                object() if value is None else value for value in values
            )
        ]
        return [
            (run_no, length)
            for run_no, length in enumerate(lengths, start=1)
            for _ in range(length)
        ]

    assert_per_entity(series.runs("value"), ["run_no", "run_length"], compute_expected)


def test_running_aggregates(series):
    def compute_expected(values):
        for end in range(1, len(values) + 1):
            non_null = [value for value in values[:end] if value is not None]
            yield end, sum(non_null) if non_null else None, min(
                non_null, default=None
            ), max(non_null, default=None)

    running = series.running(
        n=("sum", "1L"),
        total=("sum", "value"),
        low=("min", "value"),
        high=("max", "value"),
    )
    assert_per_entity(running, ["n", "total", "low", "high"], compute_expected)


def test_aggregates_per_period(series):
    def get_group_ids(row):
        return [
            other["id"]
            for other in ROWS
            if (other["entity"], other["period"]) == (row["entity"], row["period"])
        ]

    totals_df = series.totals(["period"], n="count(*)", lowest="min(id)").rows
    assert_same_rows(
        collect_rows(totals_df, "id", "n", "lowest"),
        [(row["id"], len(get_group_ids(row)), min(get_group_ids(row))) for row in ROWS],
    )


def test_quantiles_are_exact(series):
    sorted_by_size = series.with_columns(size="double(id % 1000)").reordered(
        ["size", "id"]
    )
    actual_df = (
        sorted_by_size.quantiles(low=0.25, middle=0.5)
        .rows.select("entity", "low", "middle")
        .distinct()
    )
    expected = [
        (
            rows[0]["entity"],
            *np.quantile(
                np.fmod([row["id"] for row in rows], 1000), [0.25, 0.5]
            ).tolist(),
        )
        for rows in HISTORIES
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_only_hot_key_is_split_into_balanced_segments(spark, settings):
    settings({segments.SEGMENT_ROWS_SETTING: 2000})
    entity_expr = "if(id < 50000, -1, id DIV 40)"
    df = spark.range(150_000).selectExpr(
        "xxhash64(id) AS id", f"{entity_expr} AS entity", "1 AS period"
    )
    segment_counts_df = (
        Series.of(df, ["entity"], ["period", "id"])
        .cut_rows.groupBy("entity", "_segment")
        .count()
    )
    entities, _, sizes = zip(*collect_rows(segment_counts_df), strict=True)
    assert set(entities) == {-1}
    assert sum(sizes) == 50_000
    assert max(sizes) < 5000


def test_segment_size_grows_to_bound_segment_count(spark, settings, monkeypatch):
    settings({segments.SEGMENT_ROWS_SETTING: 10})
    monkeypatch.setattr(segments, "MAX_SEGMENTS", 8)
    series = Series.of(
        spark.range(20_000).selectExpr("id", "id DIV 1000 AS entity"),
        ["entity"],
        ["id"],
    )
    assert series.cut_rows.select("entity", "_segment").distinct().count() <= 3 * 8
    assert (
        series.numbered("place").rows.where("place <> id - entity * 1000 + 1").isEmpty()
    )
