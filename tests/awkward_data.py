"""Small input tables covering edge cases: ties, duplicates, nulls, NaN, infinities and unusual strings.

All data is synthetic, including the corrupted CSV lines and vendor replies.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime, timedelta
from random import Random

from panelwatch.operators.bars import BAR_VALUE_COLUMNS
from panelwatch.operators.statements import LINE_ITEMS
from panelwatch.schemas import MEASURES, PANEL_COLUMNS
from panelwatch.sources.csv_lines import HEADER
from tests.support import INF, NAN, numbered, quarter

UNIVERSE_TICKERS = [
    "ACME",
    "acme",
    " ACME",
    "B,C",
    'Q"T',
    "BACK\\",
    "ÅÖ",
    "😀",
    "～",
    "",
    "O'NE",
    "PLAIN",
    "HOT",
]
TICKERS = [*UNIVERSE_TICKERS, "UNLISTED"]
EDGE_CASE_QUARTERS = [
    None,
    "",
    "2021Q5",
    "2021q1",
    "2021Q1\n",
    "Q1 2021",
    "0001Q1",
    "٢٠٢١Q1",
]
EDGE_CASE_NUMBERS = [None, NAN, 0.0, INF, -INF, -0.25, -1.0, 999999.0]
PERIOD_ENDS = [
    date(2020 + n // 4, 3 * (n % 4) + 1, 1) - timedelta(days=1) for n in range(1, 22)
]
STATEMENT_ITEMS = [
    *LINE_ITEMS.values(),
    *(
        ("income", item)
        for item in (
            "Adjusted EPS",
            "Diluted Average Shares",
            "Total Expenses",
            "net income",
        )
    ),
    *(("balance", item) for item in ("Total Liabilities", "Total Revenue")),
]
PULL_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(2026, 5, 1),
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    panel = _generate_panel(rng)
    return {
        "universe": [{"ticker": ticker} for ticker in [*UNIVERSE_TICKERS, "NO_DATA"]],
        "company_info": _generate_company_info(rng),
        "statements": _generate_statements(rng),
        "price_bars": _generate_price_bars(rng),
        "vendor_replies": _generate_replies(rng),
        "quarterly_financials": [
            {"row_id": index * 7919 - 10**6, **row} for index, row in enumerate(panel)
        ],
        "panel_updates": _generate_updates(rng, panel),
        "panel_csv_lines": _generate_csv_lines(rng, panel),
        "exchange_closes": _generate_closes(rng),
        "fault_plan": _generate_faults(rng, panel),
        "review_labels": _generate_labels(rng, panel),
        "rule_settings": [
            {
                "sector": "Mills",
                "std_threshold": 2.5,
                "min_consecutive": 1,
                "eps_tolerance": 0.5,
            },
            {
                "sector": "mills",
                "std_threshold": NAN,
                "min_consecutive": 5,
                "eps_tolerance": None,
            },
            {
                "sector": "",
                "std_threshold": 1.5,
                "min_consecutive": None,
                "eps_tolerance": NAN,
            },
        ],
        "lineitem": _generate_shipments(rng),
    }


def _maybe_replace(
    rng: Random, value: object, replacements: list, probability: float = 0.06
) -> object:
    return rng.choice(replacements) if rng.random() < probability else value


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_panel_row(
    rng: Random, ticker: str | None, quarter_index: int, price: float
) -> dict:
    income = rng.uniform(-20, 90)
    shares = rng.uniform(5, 50)
    eps = (
        income / shares * _maybe_replace(rng, 1.0, [1.01, 1.03, 100.0, 0.01, 2.0], 0.2)
    )
    base_values = [
        rng.uniform(90, 110),
        income,
        rng.uniform(100, 420),
        rng.uniform(400, 900),
        shares,
        eps,
        price,
    ]
    row = {
        name: _maybe_replace(rng, value, EDGE_CASE_NUMBERS)
        for name, value in zip(MEASURES, base_values, strict=True)
    }
    if ticker == "HOT" and row["revenue_mm"] in (0.0, INF, -INF):
        row["revenue_mm"] = rng.uniform(200, 900)
    return {
        "ticker": ticker,
        "quarter": _maybe_replace(rng, quarter(quarter_index), EDGE_CASE_QUARTERS),
        **row,
    }


def _generate_panel(rng: Random) -> list[dict]:
    rows = []
    for ticker in [*TICKERS, None]:
        price = 10.0
        for quarter_index in range(rng.choice([3, 9, 22, 26, 26])):
            price = _maybe_replace(rng, price, [price + 1], 0.6)
            rows += [
                _generate_panel_row(rng, ticker, quarter_index, price)
                for _ in range(_maybe_replace(rng, 1, [0, 2, 3], 0.12))
            ]
    rows += [
        _generate_panel_row(
            rng, "HOT", rng.choice([4, 4, 4, 9]), _maybe_replace(rng, 7.0, [8.0])
        )
        for _ in range(150)
    ]
    return _add_duplicates(rng, rows)


def _generate_company_info(rng: Random) -> list[dict]:
    return [
        {
            "ticker": ticker,
            "shares_outstanding": _maybe_replace(rng, 20_000_000, [0, None, -5], 0.3),
            "sector": rng.choice(
                ["Mills", "Mills", "Mills", "mills", "", "Other", None]
            ),
            "fetch_error": {"acme": "timed out", "ÅÖ": ""}.get(ticker),
        }
        for ticker in TICKERS[1:]
    ]


def _get_line_item_scale(line_item: str) -> float:
    return 0.02 if "EPS" in line_item else 2e5 if "Shares" in line_item else 4e5


def _generate_statements(rng: Random) -> list[dict]:
    cells = [
        ("PLAIN", None, STATEMENT_ITEMS[0], PULL_TIMESTAMPS[-1]),
        ("O'NE", None, STATEMENT_ITEMS[1], PULL_TIMESTAMPS[0]),
        ("", None, STATEMENT_ITEMS[4], PULL_TIMESTAMPS[0]),
    ]
    for ticker in TICKERS:
        for period_end in [*rng.sample(PERIOD_ENDS, 18), date(2021, 5, 17)]:
            for item in rng.sample(STATEMENT_ITEMS, rng.choice([1, 9, 12, 12])):
                pull_timestamps = rng.sample(PULL_TIMESTAMPS, rng.choice([1, 1, 2, 4]))
                cells += [
                    (ticker, period_end, item, pulled_at)
                    for pulled_at in pull_timestamps
                ]
    cells += [
        ("HOT", PERIOD_ENDS[0], STATEMENT_ITEMS[0], datetime(2023, 1, 1, 0, minute))
        for minute in range(40)
    ]
    rows = [
        {
            "ticker": ticker,
            "period_end": period_end,
            "statement": statement,
            "line_item": item,
            "value": _maybe_replace(
                rng,
                rng.randint(95, 105) * _get_line_item_scale(item),
                EDGE_CASE_NUMBERS,
                0.1,
            ),
            "currency": _maybe_replace(rng, "USD", ["EUR", None], 0.03),
            "pulled_at": pulled_at,
        }
        for ticker, period_end, (statement, item), pulled_at in cells
    ]
    return _add_duplicates(rng, rows)


def _generate_price_bars(rng: Random) -> list[dict]:
    offsets = [
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(hours=5),
        timedelta(hours=-5.5),
        timedelta(days=-40),
    ]
    timestamps = [
        datetime.combine(period_end, datetime.min.time()) + offset
        for period_end in PERIOD_ENDS[2:]
        for offset in offsets
    ]
    rows = [
        {
            name: _maybe_replace(rng, float(rng.randint(1, 3)), [None, NAN, INF], 0.03)
            for name in BAR_VALUE_COLUMNS
        }
        | {
            "ticker": _maybe_replace(rng, "HOT", TICKERS[1:], 0.6),
            "bar_ts": _maybe_replace(rng, rng.choice(timestamps), PULL_TIMESTAMPS),
            "utc_offset_min": rng.choice([None, 0, -300, 330]),
            "volume": _maybe_replace(rng, rng.randint(0, 500), [None]),
            "stock_splits": _maybe_replace(rng, 0.0, [2.0, NAN, None], 0.15),
            "pulled_at": rng.choice(PULL_TIMESTAMPS),
        }
        for _ in range(900)
    ]
    return _add_duplicates(rng, numbered(rows, "bar_id"))


def _generate_replies(rng: Random) -> list[dict]:
    def generate_body() -> str:
        content: dict = {"cash flow": {}}
        for statement, item in rng.sample(STATEMENT_ITEMS, 4):
            period_ends = rng.sample(
                [*PERIOD_ENDS[-3:], date(2026, 3, 31)], rng.randint(0, 3)
            )
            cells = {
                str(period_end): _maybe_replace(
                    rng, rng.randint(0, 9) * 1.5e6, [None, 7], 0.3
                )
                for period_end in period_ends
            }
            content.setdefault(statement, {})[item] = cells
        return json.dumps(content, indent=rng.choice([None, 1]))

    edge_case_bodies = [
        None,
        "",
        "<html>",
        generate_body()[:-1],
        "[]",
        '{"income":null}',
        '{"a":{"b":{"2026-02-30":1}}}',
        "{}",
    ]
    rows = [
        {
            "ticker": rng.choice([*TICKERS, "NO_DATA"]),
            "pulled_at": rng.choice([*PULL_TIMESTAMPS, datetime(2026, 3, 8, 2, 59)]),
            "fetch_error": _maybe_replace(rng, None, ["refused", ""], 0.25),
            "body": _maybe_replace(rng, generate_body(), edge_case_bodies, 0.25),
        }
        for _ in range(90)
    ]
    return _add_duplicates(rng, numbered(rows, "reply_id"))


def _sample_key(rng: Random, panel: list[dict]) -> dict:
    row = rng.choice(panel)
    return {
        "ticker": row["ticker"],
        "quarter": _maybe_replace(rng, row["quarter"], [quarter(30)], 0.1),
    }


def _generate_updates(rng: Random, panel: list[dict]) -> list[dict]:
    rows = [
        _generate_panel_row(rng, None, 0, 10.0)
        | _sample_key(rng, panel)
        | {
            "issued_at": rng.choice(PULL_TIMESTAMPS),
            "received_at": rng.choice(PULL_TIMESTAMPS),
            "action": _maybe_replace(
                rng, "upsert", ["delete", "delete", "UPSERT", None], 0.4
            ),
        }
        for _ in range(140)
    ]
    return _add_duplicates(rng, numbered(rows, "update_id"))


def _generate_csv_lines(rng: Random, panel: list[dict]) -> list[dict]:
    lines = [HEADER]
    for row in panel:
        buffer = io.StringIO()
        quoting = _maybe_replace(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
        csv.writer(buffer, quoting=quoting).writerow(
            row[name] for name in PANEL_COLUMNS
        )
        line = buffer.getvalue().rstrip("\r\n").replace("\n", " ").replace("nan", "NaN")
        corrupted_lines = [
            "",
            "  ",
            HEADER,
            line + ",",
            line + "x",
            line + " ",
            '"' + line,
            line.replace(",", ";"),
        ]
        lines.append(_maybe_replace(rng, line, corrupted_lines, 0.15))
    return numbered(
        (
            {"file_name": f"{n // 100}.csv", "line": line}
            for n, line in enumerate(lines)
        ),
        "line_id",
    )


def _generate_closes(rng: Random) -> list[dict]:
    return [
        {
            "ticker": rng.choice(TICKERS),
            "trade_date": rng.choice(PERIOD_ENDS) - timedelta(days=rng.randint(0, 1)),
            "close": _maybe_replace(rng, 5.0, [6.0, None, NAN], 0.3),
        }
        for _ in range(600)
    ]


def _generate_faults(rng: Random, panel: list[dict]) -> list[dict]:
    rows = (
        _sample_key(rng, panel)
        | {
            "action": rng.choice(
                [
                    "null",
                    "set",
                    "scale",
                    "scale",
                    "freeze",
                    "freeze",
                    "duplicate",
                    "swap",
                    None,
                ]
            ),
            "column_name": rng.choice([*MEASURES, "revenue_mm", "ticker", None]),
            "value": _maybe_replace(
                rng, rng.choice([-3.0, 40.0]), EDGE_CASE_NUMBERS, 0.4
            ),
            "anchor_quarter": _maybe_replace(
                rng, quarter(rng.randint(0, 12)), EDGE_CASE_QUARTERS, 0.2
            ),
        }
        for _ in range(160)
    )
    return numbered(rows, "fault_id")


def _generate_labels(rng: Random, panel: list[dict]) -> list[dict]:
    verdicts = ["data_error", "genuine", "genuine", "unsure", None]
    rows = (
        _sample_key(rng, panel)
        | {"verdict": rng.choice(verdicts), "reviewed_at": rng.choice(PULL_TIMESTAMPS)}
        for _ in range(150)
    )
    return numbered(rows, "review_id")


def _generate_shipments(rng: Random) -> list[dict]:
    return [
        {
            "l_suppkey": rng.choice([1, 1, 2, 3, 4, None]),
            "l_shipdate": _maybe_replace(
                rng,
                datetime(1995, 1, 1) + timedelta(hours=rng.randint(0, 60_000)),
                [None],
            ),
            "l_extendedprice": _maybe_replace(
                rng, rng.randint(8000, 9000) / 8, EDGE_CASE_NUMBERS
            ),
        }
        for _ in range(500)
    ]
