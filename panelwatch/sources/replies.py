"""Parse the vendor's raw JSON replies, nested as statement -> line item -> period end -> value."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import literal

BODY_TYPE = "map<string, map<string, map<string, double>>>"

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _build_object_pattern(value_pattern: str) -> str:
    return rf'\{{(?:\s*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+{value_pattern}\s*+,?)*+\s*+\}}'


# ``from_json`` validates syntax, but accepts null in place of an object and ignores text after the last brace.
_BODY_PATTERN = rf"\A\s*+{_build_object_pattern(_build_object_pattern(_build_object_pattern('(?:null|[-+.0-9eE]++)')))}[ \t\r\n]*+\z"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Deduplicate and parse replies, adding ``content`` and a rejection ``cause`` (null if the reply is valid)."""
    is_valid_date = (
        f"day RLIKE {literal(_DATE_PATTERN)} AND try_cast(day AS date) IS NOT NULL"
    )
    all_dates_valid = (
        "forall(map_values(content), items -> "
        f"forall(map_values(items), cells -> forall(map_keys(cells), day -> {is_valid_date})))"
    )
    return (
        replies.distinct()
        .selectExpr(
            "*", f"from_json(body, '{BODY_TYPE}', {_STRICT_JSON_OPTIONS}) AS content"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN fetch_error IS NOT NULL THEN 'fetch_failed'
                     WHEN body IS NULL OR trim(body) = '' THEN 'empty_body'
                     WHEN content IS NULL AND json_object_keys(body) IS NULL THEN 'not_a_json_object'
                     WHEN content IS NULL OR body NOT RLIKE {literal(_BODY_PATTERN)} THEN 'wrong_shape'
                     WHEN NOT {all_dates_valid} THEN 'bad_date' END AS cause""",
        )
    )


def get_rejected_replies(parsed_replies: DataFrame) -> DataFrame:
    """Return the rejected replies with their original columns and rejection cause."""
    return parsed_replies.where("cause IS NOT NULL").drop("content")


def reply_cells(parsed_replies: DataFrame) -> DataFrame:
    """Flatten valid replies to one row per statement cell, keeping cells with null values."""
    reply_columns = ("reply_id", "ticker", "pulled_at")
    return (
        parsed_replies.selectExpr(
            *reply_columns, "if(cause IS NULL, content, NULL) AS content"
        )
        .selectExpr(
            *reply_columns, f"{_explode_json_object('content')} AS (statement, items)"
        )
        .selectExpr(
            *reply_columns,
            "statement",
            f"{_explode_json_object('items')} AS (line_item, cells)",
        )
        .selectExpr(
            *reply_columns,
            "statement",
            "line_item",
            f"{_explode_json_object('cells')} AS (period_end, value)",
        )
        .selectExpr(
            *reply_columns,
            "statement",
            "line_item",
            "date(period_end) AS period_end",
            "value",
        )
    )


def _explode_json_object(map_column: str) -> str:
    """Build SQL that explodes a parsed object. JSON allows duplicate keys; only the first value is kept."""
    keys = f"map_keys({map_column})"
    entries = f"map_entries({map_column})"
    deduplicated_entries = (
        f"filter({entries}, (entry, i) -> array_position({keys}, entry.key) = i + 1)"
    )
    return f"inline(if(size(array_distinct({keys})) = size({keys}), {entries}, {deduplicated_entries}))"
