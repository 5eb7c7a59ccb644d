from __future__ import annotations

import random
from collections import Counter

import pyarrow.parquet as pq

from panelwatch.llm import queries
from panelwatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_corpus,
    with_conflicting_columns,
)


def record_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 8


def reference_shard_assignments(
    sizes: list[int], num_shards: int
) -> list[tuple[int, int]]:
    assignments = []
    rows_per_shard = Counter()
    cumulative_size = 0
    for size in sizes:
        shard = (2 * cumulative_size + size) * num_shards // (2 * sum(sizes))
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        cumulative_size += size
    return assignments


def test_shards_follow_global_cumulative_size_regardless_of_partitioning(
    spark, settings
):
    rng = random.Random(1)
    texts = ["é" * int(rng.expovariate(0.02)) for _ in range(1500)]
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = sorted(assign_shards(make_corpus(spark, texts).repartition(5), 7).collect())
    assert [(row.shard, row.slot) for row in rows] == reference_shard_assignments(
        [record_size_bytes(text) for text in texts], 7
    )


def test_ties_nulls_and_duplicates_get_unique_slots(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_TEXTS, *[(None, "same")] * 300, (3, "x" * 100), (3, "y")]
        )
    )
    sharded = assign_shards(docs.selectExpr("*", "'old' AS shard"), 4)
    assert sharded.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "shard", "slot"]
    assert sorted_rows(sharded.drop("shard", "slot")) == sorted_rows(docs)
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.shard, row.slot) for row in rows] == reference_shard_assignments(
        [record_size_bytes(row.text) for row in rows], 4
    )


def test_sharding_handles_oversized_rows_null_sizes_and_empty_input(spark):
    sharded = assign_shards(make_corpus(spark, ["a", "b" * 3_000_000, "c"]), 5)
    assert sorted_rows(sharded.drop("text")) == [(0, 0, 0), (1, 2, 0), (2, 4, 0)]
    assert sorted_rows(
        assign_shards(make_corpus(spark, ["a", "b"]), 3, size="NULL").drop("text")
    ) == [(0, 0, 0), (1, 0, 1)]
    assert assign_shards(make_corpus(spark, []), 5).count() == 0


def test_write_shards_preserves_corpus_order(spark, tmp_path):
    write_shards(
        make_corpus(spark, ["x" * (i % 17) for i in range(200)]).repartition(4),
        3,
        str(tmp_path / "out"),
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == list(range(200))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}


def test_sample_shards_are_balanced_by_size(spark, data_root):
    rows = sorted(queries.balanced_shards(spark, str(data_root / "sf0.01")).collect())
    assert [(row.shard, row.slot) for row in rows] == reference_shard_assignments(
        [row.size for row in rows], 24
    )
