"""Load the warehouse panel, merge changes into it, and keep its report and history in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelwatch.functions.numbers import nan_to_null
from panelwatch.functions.sql import literal
from panelwatch.operators.flags import Rules, find_flags, rules_are_ticker_local
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.rules import STANDARD_RULES
from panelwatch.operators.statements import PERIOD_KEY
from panelwatch.operators.updates import (
    FLAG_KEY,
    update_flag_intervals,
    get_delete_keys,
    flag_changes,
    init_flag_intervals,
    drop_superseded_updates,
    panel_versions,
    resolve_updates,
    stored_rows,
    get_updated_tickers,
    get_upsert_rows,
)
from panelwatch.schemas import (
    KEY,
    MERGED_PANEL_SCHEMA,
    STORED_PANEL_SCHEMA,
    LATEST_UPDATES_SCHEMA,
    VENDOR_PANEL_SCHEMA,
)
from panelwatch.session import checkpoint, run_concurrently
from panelwatch.sources.inputs import PANEL_TABLE
from panelwatch.sources.table import Table


def warehouse_table(
    spark: SparkSession,
    output_dir: str,
    name: str,
    schema: StructType | None = None,
    key: tuple[str, ...] = (),
) -> Table:
    """Return the named warehouse table under ``output_dir``."""
    return Table(spark, f"{output_dir}/warehouse/{name}", schema, key)


def merged_panel_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the panel table that the change feed is merged into."""
    return warehouse_table(spark, output_dir, "merged_panel", MERGED_PANEL_SCHEMA, KEY)


def vendor_panel_table(
    spark: SparkSession, output_dir: str, bucketed: bool = False
) -> Table:
    """Return the panel table standardized from vendor data."""
    return Table(
        spark,
        f"{output_dir}/warehouse/vendor_panel",
        VENDOR_PANEL_SCHEMA,
        PERIOD_KEY,
        bucketed,
    )


def report_table(spark: SparkSession, output_dir: str, name: str = "report") -> Table:
    """Return the table of flags, keyed by ticker so that a merge replaces all of a ticker's flags."""
    return Table(spark, f"{output_dir}/{name}", key=["ticker"])


def store_panel(
    panel: DataFrame,
    output_dir: str,
    name: str = PANEL_TABLE,
    schema: StructType = STORED_PANEL_SCHEMA,
) -> DataFrame:
    """Overwrite the named warehouse table and return its rows. No key is enforced; NaN is converted to null."""
    table = warehouse_table(panel.sparkSession, output_dir, name, schema)
    table.replace(nan_to_null(panel))
    return table.read()


def seed_merged_panel(panel: DataFrame, output_dir: str) -> Table:
    """Return the merged panel table, seeding it from ``panel`` if it does not exist."""
    table = merged_panel_table(panel.sparkSession, output_dir)
    table.create_if_absent(stored_rows(panel))
    return table


def merge_updates(panel: DataFrame, updates: DataFrame, output_dir: str) -> DataFrame:
    """Merge a change feed delivery into the table seeded from ``panel`` and return the merged table.

    The latest update per key is persisted, including deletes, so stale updates that arrive late are
    ignored. That state is written first; a retry still applies the updates, as they are not older than it.
    """
    table = seed_merged_panel(panel, output_dir)
    latest_updates = warehouse_table(
        table.spark, output_dir, "update_winners", LATEST_UPDATES_SCHEMA, KEY
    )
    resolved = checkpoint(
        drop_superseded_updates(resolve_updates(updates), latest_updates.read())
    )
    latest_updates.merge(resolved.where("cause IS NULL"))
    apply_resolved_updates(
        table, quarantined_updates_table(table.spark, output_dir), resolved
    )
    return table.read()


def quarantined_updates_table(spark: SparkSession, output_dir: str) -> Table:
    """Return the quarantine table holding invalid updates and their causes."""
    return Table(spark, f"{output_dir}/quarantine/updates", key=["update_id"])


def apply_resolved_updates(
    table: Table, quarantine: Table, resolved: DataFrame
) -> None:
    """Quarantine invalid updates and apply the resolved upserts and deletes."""
    run_concurrently(
        table.spark,
        lambda: quarantine.merge(resolved.where("cause IS NOT NULL")),
        lambda: table.merge(
            get_upsert_rows(resolved), cleared=get_delete_keys(resolved)
        ),
    )


def seed_merged_report(panel: DataFrame, output_dir: str, rules: Rules) -> Table:
    """Return the merged panel's report table, seeding it with a full validation if it does not exist."""
    report = report_table(panel.sparkSession, output_dir, "merged_report")
    if not report.exists():
        report.replace(find_flags(seed_merged_panel(panel, output_dir).read(), rules))
    return report


def merge_and_revalidate(
    panel: DataFrame,
    updates: DataFrame,
    output_dir: str,
    rules: Rules = STANDARD_RULES,
    delivery: str | None = None,
) -> DataFrame:
    """Merge a change feed delivery, refresh the stored report, and return the flags that changed.

    Each updated ticker is revalidated over its full history, because a new quarter can add or
    withdraw flags on earlier ones. The changes are stored in ``flag_changes``, keyed by ``delivery``,
    which defaults to a hash of the updates. They are written before the report is updated, so a retry
    after a failure at any point returns the same result.
    """
    report = seed_merged_report(panel, output_dir, rules)
    changes = Table(panel.sparkSession, f"{output_dir}/flag_changes", key=["delivery"])
    delivery_literal = literal(delivery or _content_hash(updates))

    merged, flags = merge_updates(panel, updates, output_dir), report.read()
    if rules_are_ticker_local(rules):
        updated_tickers = get_updated_tickers(updates)
        merged, flags = (
            lookup_join(df, updated_tickers, ["ticker"], "left_semi")
            for df in (merged, flags)
        )
    flags_before, flags_after = run_concurrently(
        panel.sparkSession,
        lambda: checkpoint(flags.select(*FLAG_KEY)),
        lambda: checkpoint(find_flags(checkpoint(merged), rules)),
    )
    changes.merge(
        flag_changes(flags_before, flags_after).selectExpr(
            "*", f"{delivery_literal} AS delivery"
        )
    )
    report.merge(flags_after, cleared=flags_before.select("ticker").distinct())
    return changes.read().where(f"delivery = {delivery_literal}")


def merge_monthly(
    panel: DataFrame, updates: DataFrame, output_dir: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Merge the change feed in monthly batches by ``received_at`` and return the stored flag history.

    The history has one row per interval in which a flag was active, with the months it was raised and
    withdrawn. Updates with a null ``received_at`` are skipped. The job is idempotent.
    """
    history = Table(panel.sparkSession, f"{output_dir}/flag_history", key=FLAG_KEY)
    history.create_if_absent(
        init_flag_intervals(seed_merged_report(panel, output_dir, rules).read())
    )
    months = (
        updates.selectExpr("trunc(date(received_at), 'month') AS month")
        .dropna()
        .distinct()
        .collect()
    )
    for (month,) in sorted(months):
        month_start = f"CAST({literal(month)} AS timestamp_ntz)"
        batch = updates.where(
            f"received_at >= {month_start} AND received_at < {month_start} + INTERVAL 1 MONTH"
        )
        changes = merge_and_revalidate(
            panel, batch, output_dir, rules, delivery=month.isoformat()[:7]
        )
        history.merge(update_flag_intervals(history.read(), checkpoint(changes)))
    return history.read()


def store_version_history(
    panel: DataFrame, updates: DataFrame, output_dir: str
) -> DataFrame:
    """Store and return the audit history of every company-quarter."""
    table = warehouse_table(panel.sparkSession, output_dir, "panel_versions")
    table.replace(panel_versions(panel, updates))
    return table.read()


def _content_hash(df: DataFrame) -> str:
    return df.selectExpr(
        "hex(xxhash64(sum(CAST(xxhash64(*) AS decimal(28, 0)))))"
    ).first()[0]
