"""Building blocks for streaming jobs that maintain an output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelwatch.functions.sql import aliased_columns, quoted
from panelwatch.schemas import create_empty_df
from panelwatch.session import cached, checkpoint, get_shuffle_partitions
from panelwatch.sources.table import Table


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. It resumes from its checkpoint when rebuilt with the same output directory."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger at the given interval."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def build_foreach_batch_writer(
    stream: DataFrame,
    output_dir: str,
    name: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Build an update-mode writer. ``process_batch`` must be idempotent, as a restart can replay a batch.

    Offsets and state are checkpointed alongside the corresponding outputs.
    """
    return (
        stream.writeStream.option(
            "checkpointLocation", f"{output_dir}/stream_checkpoints/{name}"
        )
        .outputMode("update")
        .foreachBatch(
            lambda batch, _: process_batch(
                _rebind_to_session(stream.sparkSession, batch)
            )
        )
    )


def build_merge_job(
    changes: DataFrame, output_dir: str, name: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that upserts only the changed rows of a streaming aggregation into the table ``name``."""
    table = Table(changes.sparkSession, f"{output_dir}/{name}", changes.schema, key)
    return StreamJob(
        build_foreach_batch_writer(changes, output_dir, name, table.merge), table.read
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream without a watermark, adding each row's first batch timestamp as ``arrived_at``.

    Streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A replayed micro-batch keeps its original timestamp.
    """
    return (
        stream.selectExpr("*", "current_timestamp() AS arrived_at")
        .groupBy(*map(quoted, stream.columns))
        .agg(
            *aliased_columns(
                arrived_at="min(arrived_at)", _last_seen_at="max(arrived_at)"
            )
        )
        .where("arrived_at = _last_seen_at")
        .drop("_last_seen_at")
    )


def cached_batch(batch: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache an aggregation's micro-batch so that multiple writes update its state only once."""
    # Spark 4.1 fails to read a cached batch that has an output ordering; coalesce discards the ordering.
    return cached(batch.coalesce(get_shuffle_partitions(batch.sparkSession)))


def get_batch_tickers(batch: DataFrame) -> DataFrame:
    """Return the distinct tickers in a micro-batch, checkpointed to avoid recomputation."""
    return checkpoint(batch.select("ticker").distinct())


def _rebind_to_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Rebind a batch to ``spark``, as the stream's session disables adaptive execution and thus skew handling."""
    return create_empty_df(spark, batch.schema).union(batch)
