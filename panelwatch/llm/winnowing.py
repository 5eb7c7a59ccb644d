"""Fingerprint documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every n-gram of ``gram`` code points is hashed, and the minimum of each ``window`` consecutive hashes
is kept with its position, choosing the rightmost on ties. Two texts that share a passage of
``gram + window - 1`` code points are guaranteed to share a fingerprint inside it, and passages
shorter than ``gram`` never match.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    lit,
    size,
    try_divide,
    zip_with,
)

from panelwatch.functions.sql import aliased_columns
from panelwatch.llm.arrays import (
    RollingHash,
    to_code_points,
    to_list_array,
    lengths_to_offsets,
)
from panelwatch.llm.batches import map_texts
from panelwatch.operators.joins import lookup_join
from panelwatch.session import checkpoint

GRAM = 20
WINDOW = 45

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"

_WINDOWS_AT_ONCE = 2**16


def fingerprint(
    text: Column | str = "text", gram: int = GRAM, window: int = WINDOW
) -> Column:
    """Return a text's selected ``hashes`` and their ascending ``positions``, as zero-based code point offsets.

    A text with fewer than ``window`` hashes keeps its minimum, and one shorter than ``gram`` is hashed
    whole. A null or empty text has no hashes. Requires no shuffle.
    """
    if gram < 1 or window < 1:
        raise ValueError("gram and window must be positive")
    return map_texts(
        partial(_compute_fingerprints, gram=gram, window=window), text, FINGERPRINT_TYPE
    )


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size, union_size = (
        size(set_op(one.hashes, other.hashes))
        for set_op in (array_intersect, array_union)
    )
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def format_fingerprint(fingerprint_col: Column) -> Column:
    """Format a fingerprint as comma-separated ``position:hash`` pairs, with the hashes in hexadecimal."""
    pairs = zip_with(
        fingerprint_col.positions,
        fingerprint_col.hashes,
        lambda pos, value: concat_ws(":", pos, F.hex(value)),
    )
    return array_join(pairs, ",")


def find_shared_fingerprints(
    docs: DataFrame, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Return each ``doc_id`` and ``position`` whose hash also occurs in a document with a smaller id.

    Every shared passage of at least ``gram + window - 1`` code points contains such a position. Each row
    references only the first occurrence (``first_doc_id``, ``first_position``), so output grows linearly
    rather than quadratically. Rows without an id or text are ignored, and duplicate rows count once.
    """
    fingerprints_df = docs.where("doc_id IS NOT NULL").select(
        "doc_id", fingerprint("text", gram, window).alias("prints")
    )
    occurrences_df = checkpoint(fingerprints_df).selectExpr(
        "doc_id",
        "inline(arrays_zip(prints.hashes, prints.positions)) AS (hash, position)",
    )
    first_seen_df = occurrences_df.groupBy("hash").agg(
        *aliased_columns(
            first="min(struct(doc_id, position))", last_doc_id="max(doc_id)"
        )
    )
    return (
        lookup_join(
            occurrences_df,
            first_seen_df.where("first.doc_id < last_doc_id"),
            ["hash"],
            "inner",
        )
        .where("doc_id > first.doc_id")
        .selectExpr(
            "doc_id",
            "position",
            "first.doc_id AS first_doc_id",
            "first.position AS first_position",
        )
        .distinct()
    )


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one text's selected hashes and their positions. Long texts are processed in overlapping chunks."""
    if not text:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gram = min(gram, len(text))
    window = min(window, len(text) - gram + 1)
    overlap = gram + window - 2
    selected_hashes = []
    selected_positions = []
    last_position = -1
    for start in range(0, len(text) - overlap, _WINDOWS_AT_ONCE):
        code_points = to_code_points(text[start : start + _WINDOWS_AT_ONCE + overlap])
        hashes = RollingHash(code_points).spans(
            slice(0, len(code_points) - gram + 1), slice(gram, None)
        )
        min_positions = start + _rightmost_minima(hashes, window)
        new_positions = min_positions[np.diff(min_positions, prepend=last_position) > 0]
        selected_hashes.append(hashes[new_positions - start])
        selected_positions.append(new_positions)
        last_position = min_positions[-1]
    return np.concatenate(selected_hashes), np.concatenate(selected_positions)


def _rightmost_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Return the index of each window's rightmost minimum. Each pass merges two windows, at most doubling the width."""
    min_offsets = np.zeros(len(values), np.min_scalar_type(window))
    width = 1
    while width < window:
        step = min(width, window - width)
        use_right = values[step:] <= values[:-step]
        min_offsets = np.maximum(
            min_offsets[:-step], (min_offsets[step:] + step) * use_right
        )
        values = np.minimum(values[:-step], values[step:])
        width += step
    return np.arange(len(values)) + min_offsets


def _compute_fingerprints(texts: pa.Array, gram: int, window: int) -> pa.Array:
    hashes, positions = zip(*(winnow(text, gram, window) for text in texts.to_pylist()))
    offsets = lengths_to_offsets([len(text_hashes) for text_hashes in hashes])
    columns = np.concatenate(hashes).view(np.int64), np.concatenate(positions).astype(
        np.int32
    )
    return pa.StructArray.from_arrays(
        [to_list_array(values, offsets) for values in columns], ["hashes", "positions"]
    )
