"""Split the report into three tables: errors to fix, genuine events to document, and unresolved flags."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from panelwatch.functions.sql import literal
from panelwatch.operators.reviews import ROUTES, route_flags
from panelwatch.session import cached, run_concurrently
from panelwatch.sources.table import Table


def store_routed_flags(
    report: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Overwrite the ``routed/fix``, ``routed/finding`` and ``routed/open`` tables and return their union."""
    spark = report.sparkSession
    tables = {route: Table(spark, f"{output_dir}/routed/{route}") for route in ROUTES}
    with cached(route_flags(report, labels)) as routed:
        writes = (
            partial(table.replace, routed.where(f"route = {literal(route)}"))
            for route, table in tables.items()
        )
        run_concurrently(spark, *writes)
    return reduce(DataFrame.union, (table.read() for table in tables.values()))
