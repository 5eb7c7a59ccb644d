"""Split rows into contiguous shards of near-equal size using a global prefix sum of row sizes.

The rows are sorted into range partitions once. Per-partition totals then give each partition's
starting offset, so every task sums only its own rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, xxhash64
from pyspark.sql.types import StructType

from panelwatch.functions.sql import typed_literal, aliased_columns, quoted
from panelwatch.session import checkpoint

# Document size in bytes: its text plus an eight-byte id.
DOCUMENT_SIZE = "coalesce(octet_length(text), 0) + 8L"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: str = DOCUMENT_SIZE,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's zero-based position within its shard in sort order.

    A row is assigned to the shard containing its midpoint, so shard sizes deviate from the target by at most
    the largest row. A null or negative ``size`` counts as 0, and nulls sort first. Ties, including duplicate
    rows, get distinct slots and may span a shard boundary. With few or very large rows, shards may be empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    data_columns = [quoted(name) for name in df.drop("shard", "slot").columns]
    tiebreakers = [xxhash64(to_json("row")), col("origin")]
    sort_keys = [*(col(f"row.{quoted(name)}") for name in order_by), *tiebreakers]
    packed_df = df.selectExpr(
        f"struct({', '.join(data_columns)}) AS row",
        f"bigint(greatest({size}, 0)) AS size",
        "spark_partition_id() AS origin",
    )
    sorted_df = checkpoint(
        packed_df.orderBy(*sort_keys).selectExpr(
            "row", "size", "spark_partition_id() AS part"
        )
    )

    partition_totals = sorted(
        sorted_df.groupBy("part")
        .agg(*aliased_columns(bytes="sum(size)", rows="count(*)"))
        .collect()
    )
    byte_offsets = list(
        accumulate((totals.bytes for totals in partition_totals), initial=0)
    )
    row_offsets = accumulate((totals.rows for totals in partition_totals), initial=0)
    partition_offsets = {
        totals.part: offsets
        for totals, offsets in zip(partition_totals, zip(byte_offsets, row_offsets))
    }
    # Boundaries and midpoints are doubled to keep them integers.
    boundaries = [
        2 * max(byte_offsets[-1], num_shards) * shard // num_shards
        for shard in range(1, num_shards)
    ]

    shard_starts = dict(
        _number_rows(sorted_df.drop("row"), partition_offsets, boundaries)
        .groupBy("shard")
        .min("number")
        .collect()
    )
    start_expr = f"{typed_literal([shard_starts.get(shard, 0) for shard in range(num_shards)], 'array<bigint>')}[shard]"
    return _number_rows(sorted_df, partition_offsets, boundaries).selectExpr(
        "row.*", "shard", f"number - {start_expr} AS slot"
    )


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write documents to a new directory as Parquet, partitioned by ``shard``. File names follow the slot order."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _number_rows(
    sorted_df: DataFrame,
    partition_offsets: dict[int, tuple[int, int]],
    boundaries: list[int],
) -> DataFrame:
    """Add each row's shard and global row number, given each partition's starting byte and row offsets."""

    def number_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_offsets = dict(partition_offsets)
        for batch in batches:
            partition_id = batch["part"][0].as_py()
            sizes = batch["size"].to_numpy()
            byte_offset, row_offset = current_offsets[partition_id]
            ends = byte_offset + np.cumsum(sizes)
            current_offsets[partition_id] = ends[-1], row_offset + len(sizes)
            shard_ids = np.searchsorted(
                boundaries, 2 * ends - sizes, side="right"
            ).astype(np.int32)
            yield batch.append_column("shard", shard_ids).append_column(
                "number", row_offset + np.arange(len(sizes))
            )

    return sorted_df.mapInArrow(
        number_batches,
        StructType([*sorted_df.schema]).add("shard", "integer").add("number", "long"),
    )
