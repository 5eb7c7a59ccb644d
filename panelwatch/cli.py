"""Command-line interface: ``python -m panelwatch <command> --input DIR --output DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from panelwatch import queries
from panelwatch.operators import charts, rules
from panelwatch.operators.flags import Rules, exception_report
from panelwatch.operators.growth import STD_THRESHOLD
from panelwatch.operators.standardize import VendorData
from panelwatch.plans import fault_drill, ingest, learning, warehouse
from panelwatch.plans.exception_run import SOURCES, ExceptionRun
from panelwatch.plans.intake import IntakeTables
from panelwatch.plans.reviews import store_routed_flags
from panelwatch.schemas import SchemaError
from panelwatch.session import build_session
from panelwatch.sources.csv_files import write_csv
from panelwatch.sources.csv_lines import read_lines
from panelwatch.sources.inputs import (
    PANEL_TABLE,
    checked_reads,
    read_table,
    stream_table,
    table_path,
)
from panelwatch.sources.table import ConcurrentWriteError, Table
from panelwatch.streaming import panel as panel_streams
from panelwatch.streaming import vendor as vendor_streams

Arguments = argparse.Namespace

# Streaming jobs that depend only on a single input table.
_SIMPLE_STREAM_JOBS = {
    "duplicate-keys": (PANEL_TABLE, panel_streams.duplicate_keys_job),
    "quarter-close": ("price_bars", vendor_streams.quarter_close_job),
    "frozen-feed": ("price_bars", vendor_streams.frozen_feed_job),
    "pull-health": ("vendor_replies", vendor_streams.pull_health_job),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelwatch").setLevel(logging.INFO)
    try:
        with checked_reads():
            args.command(
                SparkSession.getActiveSession() or build_session(args.master), args
            )
    except (
        SchemaError,
        FileNotFoundError,
        FileExistsError,
        ConcurrentWriteError,
        rules.UnknownRuleError,
    ) as error:
        parser.exit(1, f"error: {error}\n")


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of :mod:`panelwatch.queries`, keyed by name."""
    modules = [
        importlib.import_module(f"{queries.__name__}.{m.name}")
        for m in pkgutil.iter_modules(queries.__path__)
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: Arguments) -> None:
    """load a panel into the warehouse, apply the rules and write all reports"""
    run = ExceptionRun(
        spark,
        args.input,
        args.output,
        args.source,
        _select_rules(args),
        resume=not args.fresh,
    )
    if args.load_only:
        run.load()
        return
    run.run()
    run.counts_by_type.read().orderBy("place").show(truncate=False)
    run.summary.read().show()


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """standardize vendor data and save it as CSV, with per-ticker status and pull metadata"""
    ingest.ingest_to_csv(_read_vendor_data(spark, args), args.output)
    ingest.status_table(spark, args.output).read().groupBy("status").count().show()
    ingest.pull_metadata_table(spark, args.output).read().show(truncate=False)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """store a snapshot of the vendor panel as of a past pull time"""
    ingest.store_snapshot(_read_vendor_data(spark, args), args.cutoff, args.output)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """merge raw vendor responses into the stored statements and update the vendor panel"""
    ingest.refresh_from_replies(
        _read_vendor_data(spark, args),
        *_read_tables(spark, args, "vendor_replies"),
        args.output,
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """merge the change feed into the warehouse and list the flags that are new or withdrawn"""
    panel, updates = _read_tables(spark, args, PANEL_TABLE, "panel_updates")
    if args.monthly:
        history = warehouse.merge_monthly(
            panel, updates, args.output, _select_rules(args)
        )
        history.groupBy("raised_in", "withdrawn_in").count().orderBy(
            "raised_in", "withdrawn_in"
        ).show()
    else:
        warehouse.merge_and_revalidate(
            panel, updates, args.output, _select_rules(args)
        ).groupBy("change").count().show()


def _route(spark: SparkSession, args: Arguments) -> None:
    """route flags by analyst verdict into errors to fix, findings to report and open flags"""
    panel, labels = _read_tables(spark, args, PANEL_TABLE, "review_labels")
    store_routed_flags(
        exception_report(panel, _select_rules(args)), labels, args.output
    ).groupBy("route").count().show()


def _intake(spark: SparkSession, args: Arguments) -> None:
    """ingest unprocessed CSV files from a landing directory (--input)"""
    receipts = IntakeTables(spark, args.output).take_in(args.input)
    receipts.selectExpr(
        "count(*) AS files", "sum(ok_lines) AS ok_lines", "sum(bad_lines) AS bad_lines"
    ).show()


def _superseded(spark: SparkSession, args: Arguments) -> None:
    """write a file (--output) listing the directories of a table (--input) that can be expired"""
    superseded_dirs = Table(spark, args.input).superseded_folders(args.grace_writes)
    Path(args.output).write_text(
        "".join(f"{path}\n" for path in superseded_dirs), encoding="utf-8"
    )


def _land_csv(spark: SparkSession, args: Arguments) -> None:
    """convert a directory of raw CSV files into the input table for 'run --source csv'"""
    read_lines(spark, args.input).write.parquet(
        table_path(args.output, "panel_csv_lines")
    )


def _drill(spark: SparkSession, args: Arguments) -> None:
    """inject the planned faults into a copy of the panel and report which ones the rules detect"""
    panel, fault_plan = _read_tables(spark, args, PANEL_TABLE, "fault_plan")
    fault_drill.store_faulty_panel(panel, fault_plan, args.output)
    outcomes_table = Table(spark, f"{args.output}/fault_outcomes")
    outcomes_table.replace(
        fault_drill.run_fault_detection(panel, fault_plan, _select_rules(args))
    )
    outcomes_table.read().groupBy("caught").count().show()


def _learn(spark: SparkSession, args: Arguments) -> None:
    """train and save the anomaly model or verdict classifier, score the panel and report evaluation metrics"""
    job = learning.score_anomalies
    if args.model == "classifier":
        job = partial(learning.classify_verdicts, test_from=args.test_from)
    job(*_read_tables(spark, args, PANEL_TABLE, "review_labels"), args.output)
    Table(spark, f"{args.output}/{args.model}/quality").read().show()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """incrementally update a table as files arrive in an input table's directory"""
    read_stream = partial(
        stream_table, spark, args.input, files_per_batch=args.files_per_batch
    )
    if args.name == "warehouse-upsert":
        (panel,) = _read_tables(spark, args, PANEL_TABLE)
        job = panel_streams.warehouse_upsert_job(
            panel, read_stream("panel_updates"), args.output
        )
    elif args.name == "standardize":
        universe, company_info, price_bars = _read_tables(
            spark, args, "universe", "company_info", "price_bars"
        )
        vendor_data = VendorData(
            universe, company_info, read_stream("statements"), price_bars
        )
        job = vendor_streams.standardize_job(vendor_data, args.output)
    elif args.name == "exception-report":
        job = panel_streams.exception_report_job(
            read_stream(PANEL_TABLE), args.output, _select_rules(args)
        )
    elif args.name == "row-rules":
        row_rules = [
            rule
            for rule in _select_rules(args)
            if isinstance(rule, rules.Rule) and rule.prepare is None
        ]
        if not row_rules:
            raise SystemExit("error: none of the chosen rules judges single rows")
        job = panel_streams.row_rules_job(
            read_stream("panel_updates"), args.output, row_rules
        )
    else:
        table_name, build_job = _SIMPLE_STREAM_JOBS[args.name]
        job = build_job(read_stream(table_name), args.output)
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.catch_up()


def _query(spark: SparkSession, args: Arguments) -> None:
    """write the result of a named query as CSV"""
    write_csv(
        get_named_queries()[args.name](spark, args.input),
        f"{args.output}/{args.name}_csv",
    )


def _chart(spark: SparkSession, args: Arguments) -> None:
    """render a chart from a run's output directory (--input) to an SVG file (--output)"""
    if args.ticker is None:
        pages = charts.render_heatmap_pages(Table(spark, f"{args.input}/matrix").read())
        chart = pages.where(pages.page == args.page).first()
    else:
        input_dfs = (
            Table(spark, f"{args.input}/{name}").read() for name in ("trends", "report")
        )
        chart = charts.render_trend_charts(
            *(df.where(df.ticker == args.ticker) for df in input_dfs)
        ).first()
    if chart is None:
        raise SystemExit("error: there is no such heatmap page or flagged ticker")
    Path(args.output).write_text(chart.svg, encoding="utf-8")


def _read_tables(
    spark: SparkSession, args: Arguments, *table_names: str
) -> list[DataFrame]:
    return [read_table(spark, args.input, table_name) for table_name in table_names]


def _read_vendor_data(spark: SparkSession, args: Arguments) -> VendorData:
    return VendorData(*_read_tables(spark, args, *ingest.VENDOR_TABLES))


def _select_rules(args: Arguments) -> Rules:
    return rules.choose_rules(
        args.rules, args.std_threshold, args.min_consecutive, args.eps_tolerance
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelwatch", description="Exception analysis for company financials."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )

    def add_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="where to read")
        subparser.add_argument("--output", required=True, help="where to write")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    def add_rules_command(
        name: str, handler: Callable[[SparkSession, Arguments], None]
    ) -> Callable[..., object]:
        add_arg = add_command(name, handler)
        add_arg(
            "--rules",
            nargs="+",
            default=rules.STANDARD_RULE_NAMES,
            metavar="RULE",
            help=f"{', '.join(rules.STANDARD_RULE_NAMES)} (together the default), unit_error, or your package.module:NAME",
        )
        add_arg(
            "--std-threshold",
            type=float,
            default=STD_THRESHOLD,
            help="deviations that make growth abnormal",
        )
        add_arg(
            "--min-consecutive",
            type=int,
            default=rules.MIN_CONSECUTIVE,
            help="equal prices in a stale run",
        )
        add_arg(
            "--eps-tolerance",
            type=float,
            default=rules.EPS_TOLERANCE,
            help="relative gap allowed in EPS",
        )
        return add_arg

    add_arg = add_rules_command("run", _run)
    add_arg(
        "--source",
        choices=SOURCES,
        default="vendor",
        help="where the panel comes from (default: vendor)",
    )
    add_arg(
        "--load-only",
        action="store_true",
        help="stop once the warehouse is loaded; the next run resumes",
    )
    add_arg(
        "--fresh",
        action="store_true",
        help="start over even if the last run is unfinished",
    )

    add_command("ingest", _ingest)
    add_command("land-csv", _land_csv)
    add_command("refresh", _refresh)
    add_command("intake", _intake)
    add_rules_command("drill", _drill)
    add_rules_command("route", _route)

    add_arg = add_rules_command("merge", _merge)
    add_arg(
        "--monthly",
        action="store_true",
        help="merge month by month of receipt, and keep a history of the flags",
    )

    add_arg = add_command("superseded", _superseded)
    add_arg(
        "--grace-writes",
        type=int,
        default=0,
        help="spare what reads still used so many writes ago",
    )

    add_arg = add_command("snapshot", _snapshot)
    add_arg(
        "--cutoff",
        type=datetime.fromisoformat,
        required=True,
        help="last pull time to include, ISO format",
    )

    add_arg = add_command("learn", _learn)
    add_arg("model", choices=("anomaly", "classifier"))
    add_arg(
        "--test-from",
        default=learning.TEST_START_QUARTER,
        help="first quarter whose verdicts are held out",
    )

    add_arg = add_rules_command("stream", _stream)
    add_arg(
        "name",
        choices=(
            "row-rules",
            "exception-report",
            "warehouse-upsert",
            "standardize",
            *_SIMPLE_STREAM_JOBS,
        ),
    )
    add_arg(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default catch up and stop",
    )
    add_arg(
        "--files-per-batch", type=int, help="most input files to take into one batch"
    )

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    add_arg = add_command("chart", _chart)
    add_arg("--ticker", help="draw this flagged company's trend instead of the heatmap")
    add_arg("--page", type=int, default=1, help="heatmap page to draw")
    return parser
