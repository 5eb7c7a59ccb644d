"""Tests for the physical plan properties and shared directory behavior that jobs rely on at scale."""

from __future__ import annotations

import re
import time
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from panelwatch import exception_report, standard_rules
from panelwatch.operators.clipping import clip_outliers
from panelwatch.operators.joins import lookup_join
from panelwatch.operators.segments import SEGMENT_ROWS_SETTING
from panelwatch.plans import exception_run
from panelwatch.queries import reports, rules, vendor
from panelwatch.session import checkpoint, new_work_dir, get_shared_dir
from panelwatch.sources.inputs import PANEL_TABLE, read_panel, read_table, stream_table
from panelwatch.streaming.job import build_foreach_batch_writer


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_report_uses_one_column_pruned_shuffle_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(rules.all_exceptions(spark, sample_dir))
    assert count_plan_nodes(plan, "Exchange") == 1
    assert (
        "struct<row_id:bigint,ticker:string,quarter:string,revenue_mm:double,quarter_end_price:double>"
        in plan
    )
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query", [rules.all_exceptions, rules.configured_exceptions, rules.custom_rule]
)
def test_panel_with_hot_ticker_is_scanned_at_most_twice(
    spark, awkward_dir, plan_of, settings, query
):
    settings({SEGMENT_ROWS_SETTING: 20})
    plan = plan_of(query(spark, awkward_dir))
    assert len(re.findall(rf"Location: .*{PANEL_TABLE}", plan)) <= 2
    assert re.search(r"PushedFilters: .*Not\((In|EqualTo)\(ticker,.*HOT", plan)


def test_hot_ticker_checkpoint_excludes_unused_columns(
    spark, awkward_dir, plan_of, settings
):
    settings({SEGMENT_ROWS_SETTING: 20})
    rdd_scans = re.findall(
        r"Scan ExistingRDD\n.*\nArguments: (.*)",
        plan_of(rules.all_exceptions(spark, awkward_dir)),
    )
    assert rdd_scans and not any("eps_reported" in columns for columns in rdd_scans)


def test_clipping_long_unsegmented_history_runs_in_linear_time(spark):
    panel_df = spark.range(190_000).selectExpr(
        "id AS row_id",
        "'HOT' AS ticker",
        "'2020Q1' AS quarter",
        "1D + pmod(xxhash64(id), 1000) AS revenue_mm",
    )
    start_time = time.monotonic()
    assert clip_outliers(panel_df).selectExpr("max(round_no)").first()[0] > 10
    # A quadratic implementation takes several minutes at this input size.
    assert time.monotonic() - start_time < 90


def test_bars_after_last_period_end_are_filtered_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"Condition : \(+isnotnull\(next_period_end",
        plan_of(vendor.asof_price(spark, sample_dir)),
    )


def test_exception_run_scans_statements_once(spark, sample_dir, tmp_path, monkeypatch):
    original_read = exception_run.read_vendor_data
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    def read_and_count(*args):
        data = original_read(*args)
        return replace(
            data,
            statements=data.statements.mapInArrow(count_rows, data.statements.schema),
        )

    monkeypatch.setattr(exception_run, "read_vendor_data", read_and_count)
    exception_run.ExceptionRun(spark, sample_dir, str(tmp_path)).run()
    assert rows_scanned.value == read_table(spark, sample_dir, "statements").count()


def test_per_company_threshold_join_reuses_report_shuffle(
    spark, sample_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    thresholds_df = read_table(spark, sample_dir, "company_info").selectExpr(
        "ticker", "length(sector) AS deviations"
    )
    plan = plan_of(
        exception_report(
            read_panel(spark, sample_dir), standard_rules("deviations"), thresholds_df
        )
    )
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (2, 2)


def test_row_level_rule_uses_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(rules.negative_value(spark, sample_dir))
    assert count_plan_nodes(plan, "Exchange") == 0
    assert "Or(LessThan(total_equity_mm,0.0),LessThan(revenue_mm,0.0))" in plan


def test_standardize_uses_three_ticker_shuffles_and_no_cross_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(vendor.standardize_panel(spark, sample_dir))
    assert len(re.findall(r"hashpartitioning\([^)]*ticker", plan)) == 3
    # Each table is scanned once; the fifth scan and two extra exchanges only compute the distinct period ends.
    assert (
        count_plan_nodes(plan, "Scan parquet"),
        count_plan_nodes(plan, "Exchange"),
    ) == (5, 5)
    assert "struct<period_end:date,statement:string>" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_top_n_applies_partial_group_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "1, Partial" in plan_of(vendor.quarterly_bars(spark, sample_dir))
    assert "10, Partial" in plan_of(reports.review_queue(spark, sample_dir))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_lookup_join_on_aggregated_table_splits_skewed_partition(
    spark, settings, plan_of, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 3 = 0, NULL, id) AS key"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], how).selectExpr(
        "count(*)", "max(struct(*))"
    )
    assert joined_df.collect()[0][0] == (0 if how == "left_anti" else 60_000)
    assert "skew=true" in plan_of(joined_df)


def test_micro_batches_run_with_adaptive_execution(spark, sample_dir, tmp_path):
    observed = []

    def record_batch(batch_df) -> None:
        observed.append(
            (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                batch_df.count(),
            )
        )

    counts_df = stream_table(spark, sample_dir, PANEL_TABLE).groupBy().count()
    build_foreach_batch_writer(
        counts_df, str(tmp_path), "counts", record_batch
    ).trigger(availableNow=True).start().awaitTermination()
    assert observed == [("true", 1)]


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert new_work_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/trial-"
    )


def test_checkpoint_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert checkpointed_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)
