from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from panelwatch.llm import pieces, queries
from panelwatch.llm.packing import (
    SequenceFormat,
    best_fit_decreasing,
    pack_sequences,
    write_packed,
)
from tests.llm.corpus import with_conflicting_columns

TOKENS_SCHEMA = "doc_id bigint, ids array<int>"


def extract_segments(packed: pa.Table, seq_format: SequenceFormat) -> list[tuple]:
    """Validate position IDs and padding, then return (doc_id, offset, token IDs) for each segment."""
    segments = []
    matrices = seq_format.matrix(packed["input_ids"]), seq_format.matrix(
        packed["position_ids"]
    )
    for row, ids, positions in zip(packed.to_pylist(), *matrices):
        num_tokens = row["n_tokens"]
        assert (row["cu_seqlens"][0], row["cu_seqlens"][-1]) == (0, num_tokens)
        assert (ids[num_tokens:] == seq_format.end_id).all() and not positions[
            num_tokens:
        ].any()
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"])
        ):
            assert positions[start:end].tolist() == list(range(end - start))
            segments.append((doc_id, offset, ids[start:end].tolist()))
    return segments


def reassemble_documents(
    packed: pa.Table, seq_format: SequenceFormat
) -> dict[int, list[int]]:
    documents = defaultdict(list)
    for doc_id, offset, ids in sorted(extract_segments(packed, seq_format)):
        assert offset == len(documents[doc_id]) and offset % seq_format.length == 0
        documents[doc_id] += ids
    return documents


@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), min_size=1)
        )
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + size)
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == sorted(bin_loads)


@pytest.mark.parametrize("vocabulary", [1000, 200_000])
def test_write_packed_round_trips_all_documents(spark, tmp_path, vocabulary):
    rng = random.Random(1)
    seq_format = SequenceFormat(vocabulary, end_id=2, length=64)
    lengths = [
        0,
        62,
        63,
        64,
        127,
        128,
        50_000,
        *(rng.randrange(90) for _ in range(600)),
    ]
    documents = {
        doc_id: rng.choices(range(vocabulary), k=length)
        for doc_id, length in enumerate(lengths)
    }
    write_packed(
        spark.createDataFrame(list(documents.items()), TOKENS_SCHEMA).coalesce(2),
        seq_format,
        str(tmp_path / "packed"),
    )
    packed = pq.read_table(tmp_path / "packed")
    assert reassemble_documents(packed, seq_format) == {
        doc_id: [*ids, 2] for doc_id, ids in documents.items()
    }
    assert len(set(packed["sequence_id"].to_pylist())) == packed.num_rows
    assert packed["n_tokens"].to_numpy().mean() > 0.98 * seq_format.length


def test_small_pool_size_preserves_all_tokens(spark):
    seq_format = SequenceFormat(100, end_id=0, length=8)
    documents = {doc_id: [doc_id] * doc_id for doc_id in range(40)}
    packed = pack_sequences(
        spark.createDataFrame(list(documents.items()), TOKENS_SCHEMA),
        seq_format,
        pool_tokens=20,
    ).toArrow()
    assert reassemble_documents(packed, seq_format) == {
        doc_id: [*ids, 0] for doc_id, ids in documents.items()
    }


def test_packing_handles_edge_case_rows(spark):
    seq_format = SequenceFormat(10, end_id=9, length=4)
    tokens = spark.createDataFrame(
        [(1, None), (None, [1, None, 2]), (3, [5]), (3, [5])], TOKENS_SCHEMA
    )
    segments = extract_segments(
        pack_sequences(with_conflicting_columns(tokens), seq_format).toArrow(),
        seq_format,
    )
    assert sorted(segments, key=repr) == [
        (1, 0, [9]),
        (3, 0, [5, 9]),
        (3, 0, [5, 9]),
        (None, 0, [1, 2, 9]),
    ]
    assert pack_sequences(tokens.limit(0), seq_format).count() == 0
    with pytest.raises(PythonException, match="vocabulary"):
        pack_sequences(
            spark.createDataFrame([(1, [10])], TOKENS_SCHEMA), seq_format
        ).collect()


def test_packed_sample_decodes_to_original_texts(spark, sample_dir):
    model = pieces.load_piece_model()
    packed = queries.packed_sequences(spark, sample_dir).toArrow()
    documents = reassemble_documents(packed, SequenceFormat(model.size, model.end_id))
    texts = dict(
        zip(documents, model.decode(pa.array(list(documents.values()))).to_pylist())
    )
    assert texts == dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
