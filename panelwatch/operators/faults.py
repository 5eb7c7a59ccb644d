"""Inject known faults into a panel to verify that the rules detect them.

A plan entry applies to every row with its ticker and quarter. ``null``, ``set``, ``scale`` and ``freeze``
change one measure; ``duplicate`` adds a copy of the row. The plan grows with the panel, so it is
aggregated to one row per key and joined rather than compiled into expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.numbers import null_if_nan
from panelwatch.functions.sql import aliased_exprs, literal, aliased_columns
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.updates import flag_changes
from panelwatch.schemas import KEY, MEASURES


def resolve_faults(panel: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the plan entries that have every input their action requires, with the value to apply as ``operand``.

    A ``freeze`` takes its value from the first original row of its anchor quarter.
    """
    keyed_entries = plan.where("ticker IS NOT NULL AND quarter IS NOT NULL")
    freeze_entries = keyed_entries.where(
        "action = 'freeze' AND anchor_quarter IS NOT NULL"
    )
    anchors = (
        lookup_join(
            panel,
            freeze_entries.selectExpr("ticker", "anchor_quarter AS quarter").distinct(),
            KEY,
            "left_semi",
        )
        .groupBy("ticker", *aliased_columns(anchor_quarter="quarter"))
        .agg(*aliased_columns(anchor=f"min_by(struct({', '.join(MEASURES)}), row_id)"))
    )
    anchor_cases = " ".join(
        f"WHEN {literal(name)} THEN anchor.{name}" for name in MEASURES
    )
    return (
        lookup_join(keyed_entries, anchors, ["ticker", "anchor_quarter"])
        .where(
            f"""action = 'duplicate' OR column_name IN ({", ".join(map(literal, MEASURES))}) AND (
                    action = 'null'
                    OR action IN ('set', 'scale') AND {null_if_nan("value")} IS NOT NULL
                    OR action = 'freeze' AND anchor IS NOT NULL)"""
        )
        .selectExpr(
            "fault_id",
            *KEY,
            "action",
            "if(action = 'duplicate', NULL, column_name) AS column_name",
            f"""CASE action WHEN 'null' THEN NULL WHEN 'freeze' THEN CASE column_name {anchor_cases} END
                            ELSE value END AS operand""",
        )
    )


def inject_faults(panel: DataFrame, faults: DataFrame) -> DataFrame:
    """Apply the output of :func:`resolve_faults` to the panel. ``copy_no`` is 0 for originals and numbers the copies.

    If several faults target the same cell, only the highest ``fault_id`` applies. Copies contain the modified values.
    """
    latest_fault_exprs = {
        f"{name}_fault": f"""max_by(struct(action = 'scale' AS scales, operand),
                                    if(column_name = {literal(name)}, fault_id, NULL))"""
        for name in MEASURES
    }
    faults_by_key = faults.groupBy(*KEY).agg(
        *aliased_columns(
            copies="int(count_if(action = 'duplicate'))", **latest_fault_exprs
        )
    )
    measure_exprs = {name: null_if_nan(f"""CASE WHEN {name}_fault IS NULL THEN {name}
                     WHEN {name}_fault.scales THEN {name} * {name}_fault.operand
                     ELSE {name}_fault.operand END""") for name in MEASURES}
    return lookup_join(panel, faults_by_key, KEY).selectExpr(
        "row_id",
        "explode(sequence(0, coalesce(copies, 0))) AS copy_no",
        *KEY,
        *aliased_exprs(**measure_exprs),
    )


def evaluate_fault_detection(
    panel: DataFrame,
    plan: DataFrame,
    faults: DataFrame,
    report_before: DataFrame,
    report_after: DataFrame,
) -> DataFrame:
    """Return each plan entry's affected row count and the exception types newly reported for its key."""
    new_types = (
        flag_changes(report_before, report_after)
        .where("change = 'new'")
        .groupBy(*KEY)
        .agg(
            *aliased_columns(
                new_types="array_join(sort_array(collect_list(exception_type)), ',')"
            )
        )
    )
    outcomes = (
        panel.groupBy(*KEY)
        .agg(*aliased_columns(rows_hit="count(*)"))
        .join(new_types, list(KEY), "left")
    )
    return (
        plan.select("fault_id")
        .join(lookup_join(faults, outcomes, KEY), "fault_id", "left")
        .selectExpr(
            "fault_id",
            "coalesce(rows_hit, 0) AS rows_hit",
            "coalesce(new_types, '') AS new_types",
        )
        .selectExpr("*", "new_types <> '' AS caught")
    )
