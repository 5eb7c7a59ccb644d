"""Tests for parsing and loading raw vendor replies. All bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

from panelwatch.plans.ingest import load_replies
from panelwatch.schemas import INPUT_SCHEMAS
from panelwatch.sources.replies import parse_replies, reply_cells
from panelwatch.sources.table import Table
from tests.support import make_df, numbered, collect_rows


def make_replies_df(spark, bodies, fetch_error=None):
    rows = (
        {
            "ticker": "A",
            "pulled_at": datetime(2026, 5, 1),
            "body": b,
            "fetch_error": fetch_error,
        }
        for b in bodies
    )
    return make_df(spark, numbered(rows, "reply_id"), INPUT_SCHEMAS["vendor_replies"])


def make_reply_body(cells: str) -> str:
    return '{"income":{"Net Income":{' + cells + "}}}"


def test_rejects_entire_body_unless_it_matches_schema(spark):
    expected_causes = {
        make_reply_body('"2024-02-29":-1.5e3,"2024-03-31":null'): None,
        ' {"a": {}, "b\\"}": {"c": {}}}\n': None,
        "{}": None,
        None: "empty_body",
        " ": "empty_body",
        "<html>busy</html>": "not_a_json_object",
        "[{}]": "not_a_json_object",
        make_reply_body('"2024-03-31":1')[:-1]: "not_a_json_object",
        make_reply_body('"2024-03-31":1,'): "not_a_json_object",
        make_reply_body('"2024-03-31":NaN'): "not_a_json_object",
        "{} {}": "wrong_shape",
        "{'a':{}}": "wrong_shape",
        '{"income":null}': "wrong_shape",
        '{"income":{"Net Income":5}}': "wrong_shape",
        make_reply_body('"2024-03-31":"5"'): "wrong_shape",
        make_reply_body('"2024-03-31":true'): "wrong_shape",
        make_reply_body('"2024-03-31":{}'): "wrong_shape",
        make_reply_body('"2024-03-31":1,"2023-02-29":null'): "bad_date",
        make_reply_body('"2024-3-31":1'): "bad_date",
        make_reply_body('"2024-03-31T00:00":1'): "bad_date",
    }
    assert (
        dict(
            collect_rows(
                parse_replies(make_replies_df(spark, expected_causes)), "body", "cause"
            )
        )
        == expected_causes
    )


def test_rejects_failed_fetch_regardless_of_body(spark):
    assert collect_rows(
        parse_replies(make_replies_df(spark, ["{}"], fetch_error="")), "cause"
    ) == [("fetch_failed",)]


def test_deduplicates_json_keys_at_every_nesting_level(spark):
    body = '{"s":{"i":{"2024-03-31":1,"2024-03-31":2},"i":{"2024-06-30":3}},"s":{"j":{"2024-03-31":4}}}'
    cells = reply_cells(parse_replies(make_replies_df(spark, [body])))
    assert collect_rows(cells, "statement", "line_item", "period_end", "value") == [
        ("s", "i", date(2024, 3, 31), 1.0)
    ]


def test_large_body_is_flattened_without_truncation(spark):
    values = {date(1950, 1, 1) + timedelta(days=n): float(n) for n in range(30_000)}
    body = json.dumps(
        {"income": {"Net Income": {str(day): value for day, value in values.items()}}}
    )
    assert (
        dict(
            collect_rows(
                reply_cells(parse_replies(make_replies_df(spark, [body]))),
                "period_end",
                "value",
            )
        )
        == values
    )


def test_load_replies_is_idempotent(spark, tmp_path):
    replies = make_replies_df(spark, [make_reply_body('"2024-03-31":null'), "{"])
    for _ in range(2):
        cells = load_replies(replies.union(replies), str(tmp_path))
    assert collect_rows(cells, "reply_id", "value") == [(1, None)]
    quarantined_df = Table(spark, f"{tmp_path}/quarantine/replies").read()
    assert collect_rows(quarantined_df, "reply_id", "body", "cause") == [
        (2, "{", "not_a_json_object")
    ]
