"""Streaming jobs for panel rows and panel updates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelwatch.functions.sql import aliased_columns
from panelwatch.operators.flags import Rules, find_flags, rules_are_ticker_local
from panelwatch.operators.layout import Layout
from panelwatch.operators.rules import ROW_RULES, STANDARD_RULES, Rule
from panelwatch.operators.segments import materialize
from panelwatch.operators.updates import resolve_updates
from panelwatch.plans.warehouse import (
    apply_resolved_updates,
    quarantined_updates_table,
    report_table,
    seed_merged_panel,
)
from panelwatch.schemas import KEY, REPORT_SCHEMA, STORED_PANEL_SCHEMA, create_empty_df
from panelwatch.sources.table import Table
from panelwatch.streaming.job import (
    StreamJob,
    get_batch_tickers,
    cached_batch,
    build_foreach_batch_writer,
    deduplicate_stream,
    build_merge_job,
)


def row_rules_job(
    updates: DataFrame, output_dir: str, rules: Sequence[Rule] = ROW_RULES
) -> StreamJob:
    """Build a job that applies row-level rules to upserts and appends each flag once, even on redelivery.

    Deduplication runs after rule evaluation, so only flagged updates are kept in state.
    """
    flags = find_flags(
        updates.where("action = 'upsert'"), rules, Layout(tie_break=("update_id",))
    )
    new_flags = deduplicate_stream(flags).drop("arrived_at")
    return build_merge_job(
        new_flags, output_dir, "update_flags", ["update_id", "exception_type"]
    )


def duplicate_keys_job(rows: DataFrame, output_dir: str) -> StreamJob:
    """Build a job that maintains a table of duplicate (ticker, quarter) keys."""
    duplicate_keys = (
        rows.groupBy(*KEY)
        .agg(
            *aliased_columns(
                copies="count(*)", first_row_id="min(row_id)", last_row_id="max(row_id)"
            )
        )
        .where("copies > 1")
    )
    return build_merge_job(duplicate_keys, output_dir, "duplicate_keys", KEY)


def warehouse_upsert_job(
    panel: DataFrame, updates: DataFrame, output_dir: str
) -> StreamJob:
    """Build a job that merges a change feed into a table seeded from ``panel``, quarantining invalid updates."""
    table = seed_merged_panel(panel, output_dir)
    quarantine = quarantined_updates_table(panel.sparkSession, output_dir)

    def merge_batch(batch: DataFrame) -> None:
        with cached_batch(batch) as resolved_updates:
            apply_resolved_updates(table, quarantine, resolved_updates)

    return StreamJob(
        build_foreach_batch_writer(
            resolve_updates(updates), output_dir, "merged_panel", merge_batch
        ),
        table.read,
    )


def exception_report_job(
    rows: DataFrame, output_dir: str, rules: Rules = STANDARD_RULES
) -> StreamJob:
    """Build a job that keeps the exception report equal to a batch run over all rows received so far.

    A new row can add or retract flags on its ticker's earlier rows. History is therefore stored in a
    table rather than one state value per ticker, and each micro-batch's tickers are re-evaluated from
    their buckets. Only cross-ticker rules require re-evaluating the full table on every micro-batch.
    """
    spark = rows.sparkSession
    history = Table(
        spark,
        f"{output_dir}/warehouse/received_panel",
        STORED_PANEL_SCHEMA,
        ["row_id"],
        bucketed=True,
    )
    report = report_table(spark, output_dir, "received_report")

    def update_report(batch: DataFrame) -> None:
        history.merge(batch)
        if rules_are_ticker_local(rules):
            tickers = get_batch_tickers(batch)
            report.merge(
                find_flags(materialize(history.read_tickers(tickers)), rules),
                cleared=tickers,
            )
        else:
            report.replace(find_flags(materialize(history.read()), rules))

    def read_report() -> DataFrame:
        return (
            report.read().selectExpr(*REPORT_SCHEMA.names)
            if report.exists()
            else create_empty_df(spark, REPORT_SCHEMA)
        )

    return StreamJob(
        build_foreach_batch_writer(rows, output_dir, "report", update_report),
        read_report,
    )
