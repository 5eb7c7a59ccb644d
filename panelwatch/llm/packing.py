"""Pack token ids into fixed-length training sequences using best-fit decreasing.

Only documents longer than a sequence are split, and no tokens are dropped. Each task packs its own rows
in pools of bounded size, which avoids a shuffle; a pool of a few thousand documents is enough to keep
padding well under one percent.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from panelwatch.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    flat_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from panelwatch.llm.batches import iter_slices
from panelwatch.llm.tables import materialize_parquet

PACKED_SCHEMA = (
    "n_tokens int, input_ids binary, position_ids binary, cu_seqlens array<int>, "
    "doc_ids array<bigint>, doc_offsets array<bigint>"
)


@dataclass(frozen=True)
class SequenceFormat:
    """Layout of packed sequences. ``end_id`` is both the end-of-document token and the padding token."""

    vocabulary_size: int
    end_id: int
    length: int = 2048

    @property
    def cell_type(self) -> np.dtype:
        """The little-endian unsigned dtype of the id and position matrices: 16 bits if the values fit, otherwise 32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size, self.length) <= 2**16 else "<u4"
        )

    def matrix(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode a packed ``input_ids`` or ``position_ids`` column into a matrix with one row per sequence."""
        return (
            to_ragged_bytes(column.combine_chunks())[0]
            .view(self.cell_type)
            .reshape(-1, self.length)
        )


class CapacityTree:
    """A segment tree that indexes open bins by remaining capacity to find the best fit in logarithmic time."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins = defaultdict(list)

    def put(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._refresh(remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for ``size`` and return its id and remaining capacity, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._refresh(remaining)
        return bin_id, remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin id. Items are assigned largest first, each to the bin left with the least free capacity."""
    bin_ids = np.empty(len(sizes), np.int64)
    tree = CapacityTree(capacity)
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, remaining = tree.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[item] = bin_id
        tree.put(bin_id, remaining - size)
    return bin_ids


def pack_sequences(
    tokens: DataFrame, layout: SequenceFormat, pool_tokens: int = 2**22
) -> DataFrame:
    """Pack the ``ids`` of each ``doc_id`` into one row per sequence. Other columns are dropped.

    ``input_ids`` and ``position_ids`` are matrix rows; positions restart at each segment and are 0 in
    the padding. ``cu_seqlens`` holds cumulative segment lengths from 0 to ``n_tokens``, and ``doc_ids`` and
    ``doc_offsets`` identify each segment's source. Null or empty ids produce a single end token, null elements
    are skipped, duplicate rows are each packed, and a null ``doc_id`` stays null. An out-of-vocabulary id
    raises an error. Which documents share a sequence depends on the partitioning.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_pool(pool, layout)
            for pool in _iter_document_pools(batches, pool_tokens)
        )

    projected = tokens.selectExpr("CAST(doc_id AS BIGINT)", "CAST(ids AS ARRAY<INT>)")
    return projected.mapInArrow(pack_partition, PACKED_SCHEMA)


def write_packed(tokens: DataFrame, layout: SequenceFormat, path: str) -> DataFrame:
    """Write the packed sequences to a new Parquet directory, each with a unique ``sequence_id``, and read them back."""
    packed = pack_sequences(tokens, layout).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )
    return materialize_parquet(packed, path)


def _iter_document_pools(
    batches: Iterator[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Buffer whole documents, yielding a pool when it reaches ``pool_tokens`` or the input ends."""
    pool, n_tokens = [], 0
    for batch in batches:
        for row_slice in iter_slices(batch["ids"], max(pool_tokens // 4, 1)):
            pool.append(batch[row_slice])
            n_tokens += len(pool[-1]["ids"].flatten()) + pool[-1].num_rows
            if n_tokens >= pool_tokens:
                yield pa.concat_batches(pool)
                pool, n_tokens = [], 0
    if n_tokens:
        yield pa.concat_batches(pool)


def _pack_pool(pool: pa.RecordBatch, layout: SequenceFormat) -> pa.RecordBatch:
    ids, offsets = flat_lists(pool["ids"])
    ids = np.insert(ids, offsets[1:], layout.end_id)
    if ids.min() < 0 or ids.max() >= layout.vocabulary_size:
        raise ValueError(
            f"token ids must lie in a vocabulary of {layout.vocabulary_size}"
        )
    offsets = lengths_to_offsets(np.diff(offsets) + 1)

    segment_counts = -(-np.diff(offsets) // layout.length)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
    doc_offsets = (
        concat_ranges(np.zeros_like(segment_counts), segment_counts) * layout.length
    )
    sizes = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, layout.length)

    rows = best_fit_decreasing(sizes, layout.length)
    order = np.lexsort([-sizes, rows])
    rows = rows[order]
    doc_indices = doc_indices[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    segment_offsets = lengths_to_offsets(np.bincount(rows))
    token_offsets = lengths_to_offsets(sizes)
    ends = token_offsets[1:] - token_offsets[segment_offsets[rows]]

    input_ids = np.full((rows[-1] + 1, layout.length), layout.end_id, layout.cell_type)
    position_ids = np.zeros_like(input_ids)
    positions = np.arange(layout.length)
    for row, end, size, source_start in np.column_stack(
        [rows, ends, sizes, offsets[doc_indices] + doc_offsets]
    ).tolist():
        input_ids[row, end - size : end] = ids[source_start : source_start + size]
        position_ids[row, end - size : end] = positions[:size]

    row_offsets = np.arange(len(segment_offsets)) * layout.length
    cu_seqlens = np.insert(ends, segment_offsets[:-1], 0).astype(np.int32)
    return pa.record_batch(
        {
            "n_tokens": ends[segment_offsets[1:] - 1].astype(np.int32),
            "input_ids": to_binary_array(input_ids.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "position_ids": to_binary_array(position_ids.ravel(), row_offsets).cast(
                pa.binary()
            ),
            "cu_seqlens": to_list_array(
                cu_seqlens, lengths_to_offsets(np.diff(segment_offsets) + 1)
            ),
            "doc_ids": to_list_array(pool["doc_id"].take(doc_indices), segment_offsets),
            "doc_offsets": to_list_array(doc_offsets, segment_offsets),
        }
    )
