"""Change feed operators for upserts and deletes keyed by company-quarter. Updates may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import nan_to_null
from panelwatch.functions.sql import aliased_columns
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.segments import materialize
from panelwatch.operators.series import Series
from panelwatch.schemas import KEY, MEASURES, PANEL_COLUMNS

INVALID_CAUSE = """CASE WHEN ticker IS NULL OR quarter IS NULL THEN 'missing_key'
                        WHEN action IS NULL OR action NOT IN ('upsert', 'delete') THEN 'unknown_action' END"""
_IS_VALID = f"({INVALID_CAUSE}) IS NULL"

# The key columns of a flag, and the placeholder delivery name for the initial state.
FLAG_KEY = (*KEY, "exception_type")
INITIAL = "initial"


def resolve_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update per key, plus the deduplicated invalid updates with their ``cause``.

    Updates are ordered by ``issued_at``, then ``update_id``; arrival order is ignored. In streaming
    queries the latest update is kept as per-key state, so an older update never overwrites a newer one.
    """
    update_struct = (
        f"struct(issued_at, update_id, received_at, action, {', '.join(MEASURES)})"
    )
    return (
        nan_to_null(updates)
        .groupBy(
            *KEY, *aliased_columns(_invalid_id=f"if({_IS_VALID}, NULL, update_id)")
        )
        .agg(*aliased_columns(winner=f"max({update_struct})"))
        .selectExpr(*KEY, "winner.*")
        .selectExpr("*", f"{INVALID_CAUSE} AS cause")
    )


def drop_superseded_updates(
    resolved: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Drop valid updates that are older than the latest update previously delivered for the same key."""
    previous_versions = latest_updates.selectExpr(
        *KEY, "struct(issued_at, update_id) AS _earlier"
    )
    is_superseded = "cause IS NULL AND struct(issued_at, update_id) < _earlier"
    return (
        lookup_join(resolved, previous_versions, KEY)
        .where(f"({is_superseded}) IS NOT TRUE")
        .drop("_earlier")
    )


def get_updated_tickers(updates: DataFrame) -> DataFrame:
    """Return the distinct tickers that have a valid update."""
    return updates.where(_IS_VALID).select("ticker").distinct()


def stored_rows(panel: DataFrame) -> DataFrame:
    """Project loaded panel rows to the merged table schema, with a ``row_id`` and a null ``update_id``."""
    return nan_to_null(panel).selectExpr(
        "row_id", "bigint(NULL) AS update_id", *PANEL_COLUMNS
    )


def get_upsert_rows(resolved: DataFrame) -> DataFrame:
    """Project valid resolved upserts to the merged table schema, with an ``update_id`` and a null ``row_id``."""
    upserts = resolved.where("cause IS NULL AND action = 'upsert'")
    return upserts.selectExpr("bigint(NULL) AS row_id", "update_id", *PANEL_COLUMNS)


def get_delete_keys(resolved: DataFrame) -> DataFrame:
    """Return the keys whose latest valid update is a delete."""
    return resolved.where("cause IS NULL AND action = 'delete'").select(*KEY)


def panel_versions(panel: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history: every loaded row and valid upsert with its validity interval.

    ``valid_from`` is null for rows from the initial load, and ``valid_to`` is null for current rows.
    """
    changes = materialize(
        nan_to_null(updates.where(_IS_VALID))
        .selectExpr("update_id", *PANEL_COLUMNS, "issued_at AS valid_from", "action")
        .distinct()
    )
    first_changes = changes.groupBy(*KEY).agg(
        *aliased_columns(valid_to="min(valid_from)")
    )
    initial_rows = stored_rows(panel).selectExpr(
        "*", "CAST(NULL AS timestamp_ntz) AS valid_from"
    )
    upserts = (
        Series.of(changes, KEY, ["valid_from", "update_id"])
        .shifted(-1, valid_to="valid_from")
        .rows.where("action = 'upsert'")
        .selectExpr(
            "bigint(NULL) AS row_id",
            "update_id",
            *PANEL_COLUMNS,
            "valid_from",
            "valid_to",
        )
    )
    return lookup_join(initial_rows, first_changes, KEY).unionByName(upserts)


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each company-quarter and exception type whose flag count differs between two reports."""
    return (
        before.selectExpr(*FLAG_KEY, "false AS is_after")
        .union(after.selectExpr(*FLAG_KEY, "true"))
        .groupBy(*FLAG_KEY)
        .agg(
            *aliased_columns(
                flags_before="count_if(NOT is_after)", flags_after="count_if(is_after)"
            )
        )
        .where("flags_before <> flags_after")
        .selectExpr(
            "*",
            """CASE WHEN flags_before = 0 THEN 'new'
                    WHEN flags_after = 0 THEN 'withdrawn' ELSE 'recounted' END AS change""",
        )
    )


def init_flag_intervals(report: DataFrame) -> DataFrame:
    """Create one open interval per company-quarter and exception type in the initial report."""
    return report.selectExpr(
        *FLAG_KEY, f"'{INITIAL}' AS raised_in", "string(NULL) AS withdrawn_in"
    ).distinct()


def update_flag_intervals(intervals: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute all intervals for the flags raised or withdrawn in ``changes``.

    ``changes`` is the output of :func:`flag_changes` plus a ``delivery`` column. Existing intervals
    are unpivoted into events and rebuilt, so replaying an event is idempotent. Delivery names must
    sort chronologically.
    """
    events = changes.where("change <> 'recounted'").selectExpr(
        *FLAG_KEY, "delivery", "change = 'new' AS raises"
    )
    existing_events = lookup_join(intervals, events, FLAG_KEY, "left_semi").selectExpr(
        *FLAG_KEY,
        "stack(2, raised_in, true, withdrawn_in, false) AS (delivery, raises)",
    )
    over_clause = f"OVER (PARTITION BY {', '.join(FLAG_KEY)} ORDER BY delivery <> '{INITIAL}', delivery)"
    return (
        existing_events.where("delivery IS NOT NULL")
        .union(events)
        .groupBy(*FLAG_KEY, "delivery")
        # A delivery split across batches may have both raised and withdrawn the same flag.
        .agg(
            *aliased_columns(
                raises="bool_or(raises)",
                undone="bool_or(raises) AND bool_or(NOT raises)",
            )
        )
        .where("NOT undone")
        .selectExpr("*", f"lag(raises, 1, false) {over_clause} AS was_open")
        .where("raises <> was_open")
        .selectExpr("*", f"lead(delivery) {over_clause} AS withdrawn_in")
        .where("raises")
        .selectExpr(*FLAG_KEY, "delivery AS raised_in", "withdrawn_in")
    )
