"""Read corpus tables and materialize intermediate tables that survive executor loss."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from panelwatch.session import new_work_dir
from panelwatch.sources.files import Files
from panelwatch.sources.inputs import table_path

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 32


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(input_dir, table))


def materialize_parquet(
    rows: DataFrame, path: str, compression: str = "zstd"
) -> DataFrame:
    """Write rows as Parquet and read them back. The path must not already exist."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's estimated size fits the limit. Otherwise joins shuffle it."""
    estimated_bytes = rows.selectExpr(
        f"sum(octet_length(to_json(struct(*))) + {_BYTES_PER_ROW})"
    ).first()[0]
    return broadcast(rows) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else rows


class ScratchDirectory:
    """A temporary directory for intermediate tables, created in the shared work directory and removed on exit."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._files = Files(spark)
        self._folder = new_work_dir(spark, purpose)
        self._numbers = count()

    def new_path(self) -> str:
        """Return an unused path in the directory."""
        return f"{self._folder}/{next(self._numbers)}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the rows as Parquet. Unlike a checkpoint, the copy is compressed and columnar."""
        return materialize_parquet(rows, self.new_path())

    def __enter__(self) -> ScratchDirectory:
        self._files.make_folder(self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove_own(self._folder)
