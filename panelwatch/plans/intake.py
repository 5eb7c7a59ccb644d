"""Ingest panel CSV files from a landing directory exactly once, recording a receipt per file."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.sql import literal, aliased_columns
from panelwatch.plans.warehouse import warehouse_table
from panelwatch.schemas import LANDED_PANEL_SCHEMA, RECEIPTS_SCHEMA
from panelwatch.session import cached, checkpoint, run_concurrently
from panelwatch.sources.csv_lines import add_line_numbers, parse_panel_lines
from panelwatch.sources.files import Files
from panelwatch.sources.table import Table

# Maximum files per batch when ingesting a backlog. A batch is committed once its receipts are written.
FILES_PER_STEP = 10_000


class IntakeTables:
    """Target tables for file ingestion: valid ``rows``, quarantined ``bad_lines``, and ``receipts``.

    A file is identified by its path relative to the landing directory and must not change after landing.
    Its receipt is written last and its lines overwrite any from a failed attempt, so retries are idempotent.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.rows = warehouse_table(
            spark, output_dir, "landed_panel", LANDED_PANEL_SCHEMA, ("file_name",)
        )
        self.bad_lines = Table(
            spark, f"{output_dir}/quarantine/landed_lines", key=["file_name"]
        )
        self.receipts = Table(
            spark, f"{output_dir}/receipts", RECEIPTS_SCHEMA, ["file_name"]
        )

    def take_in(self, landing_dir: str) -> DataFrame:
        """Ingest the files that have no receipt yet and return all receipts. Zero-byte files remain pending."""
        fs = Files(self.spark)
        relative_path = f"substring(file_path, {len(fs.uri(landing_dir)) + 2})"
        file_name_expr = (
            f"url_decode(replace({relative_path}, '+', '%2B')) AS file_name"
        )
        landed_files = fs.listing(landing_dir).selectExpr("file_path", file_name_expr)
        pending_files = checkpoint(
            landed_files.join(self.receipts.read(), "file_name", "left_anti")
        )
        for batch in batched(
            pending_files.select("file_path").toLocalIterator(), FILES_PER_STEP
        ):
            in_batch = f"_metadata.file_path IN ({', '.join(literal(file.file_path) for file in batch)})"
            lines = add_line_numbers(
                self.spark.read.text(landing_dir, recursiveFileLookup=True).where(
                    in_batch
                )
            )
            self._store(lines.selectExpr(file_name_expr, "line_no", "line"))
        return self.receipts.read()

    def _store(self, lines: DataFrame) -> None:
        parsed = parse_panel_lines(lines).selectExpr(
            "* EXCEPT (line)", "if(status = 'ok', NULL, line) AS line"
        )
        with cached(parsed) as parsed:
            invalid = parsed.where("status <> 'ok'").select(
                *lines.columns, "status", "cause"
            )
            run_concurrently(
                self.spark,
                lambda: self.rows.merge(parsed.where("status = 'ok'")),
                lambda: self.bad_lines.merge(invalid),
            )
            self.receipts.merge(_build_receipts(lines, parsed))


def _build_receipts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    bad_line_no = "if(status <> 'ok', line_no, NULL)"
    return (
        parsed.select("file_name", "line_no", "status")
        .union(lines.selectExpr("file_name", "line_no", "NULL"))
        .groupBy("file_name")
        .agg(
            *aliased_columns(
                line_count="max(line_no)",
                ok_lines="count_if(status = 'ok')",
                bad_lines=f"count({bad_line_no})",
                first_bad_line=f"min({bad_line_no})",
                last_bad_line=f"max({bad_line_no})",
            )
        )
        .selectExpr("*", "line_count - ok_lines - bad_lines AS skipped_lines")
    )
