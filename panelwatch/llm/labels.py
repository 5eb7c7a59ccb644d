"""Labelled examples for the classifiers: the held-out split and a size-limited training sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from panelwatch.functions.sql import aliased_columns, quoted

IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 <=> 1"


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Sample distinct texts and their binary labels, up to ``max_rows`` ids and ``max_bytes`` of text per class.

    Sampling and ordering are hash-based, so the result is independent of partitioning. Texts are never
    truncated. Rows with a null id, null label, or null or empty text are excluded. An id or text with
    conflicting labels is labelled 1.
    """
    doc_labels = (
        labels.where(f"doc_id IS NOT NULL AND {quoted(label_col)} IN (0, 1)")
        .groupBy("doc_id")
        .agg(*aliased_columns(label=f"int(max({quoted(label_col)}))"))
    )
    negatives, positives = (
        doc_labels.where(f"label = {value}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        for value in (0, 1)
    )
    window_spec = "PARTITION BY label ORDER BY xxhash64(text)"
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(negatives.union(positives)), "doc_id")
        .where(f"octet_length(text) BETWEEN 1 AND {max_bytes}")
        .groupBy("text")
        .agg(*aliased_columns(label="max(label)"))
        .selectExpr(
            "*", f"sum(octet_length(text)) OVER ({window_spec}) AS bytes_so_far"
        )
        .where(f"bytes_so_far <= {max_bytes}")
        .toArrow()
        .sort_by([("label", "ascending"), ("bytes_so_far", "ascending")])
    )
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
