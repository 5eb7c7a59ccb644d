from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from hashlib import sha256

import pytest

from panelwatch.llm import queries, tables
from panelwatch.llm.decontamination import contamination, drop_contaminated
from panelwatch.llm.phrase_index import PhraseIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_corpus,
    prose,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text: str | None) -> tuple[str, ...]:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
    )


def reference_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        item_tokens = split(text)
        for start in range(max(len(item_tokens) - 9, bool(item_tokens))):
            item_ids_by_ngram[item_tokens[start : start + 10]].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        doc_tokens = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(doc_tokens) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    doc_tokens[start : start + length]
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results.append(
            (
                doc_id,
                len(doc_tokens),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return sorted(results, key=repr)


def find_match_end(
    doc_tokens: tuple[str, ...], start: int, phrase: list[str], slop: int
) -> int | None:
    remaining_tokens = list(phrase)
    for end, token in enumerate(
        doc_tokens[start : start + len(phrase) + slop], start + 1
    ):
        remaining_tokens = remaining_tokens[token == remaining_tokens[0] :]
        if not remaining_tokens:
            return end if doc_tokens[start] == phrase[0] else None
    return None


@pytest.fixture(scope="module")
def dense_index(spark, tmp_path_factory):
    rng = random.Random(1)
    docs = make_corpus(
        spark,
        [
            " ".join(rng.choices("abcd", [8, 4, 2, 1], k=length))
            for length in (0, 1, 5, 128, 300)
        ],
    )
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PhraseIndex.build(docs, path)
    return PhraseIndex.open(docs, path)


@pytest.mark.parametrize(("slop", "lists"), [(0, 1), (0, 4), (2, 2)])
def test_phrase_and_proximity_search_find_every_occurrence(
    spark, dense_index, slop, lists
):
    phrases = list(
        enumerate(
            map(list, ["", "d", "aa", "abc", "cab", "aabaa", "dcd", "ax", "bacabad"])
        )
    )
    phrases_df = spark.createDataFrame(
        phrases * 2, "phrase_id int, words array<string>"
    )
    expected = [
        (phrase_id, doc_id, start, end)
        for doc_id, text in dense_index.docs.collect()
        for phrase_id, phrase in phrases[1:]
        for start in range(len(split(text)))
        if (end := find_match_end(split(text), start, phrase, slop))
    ]
    assert sorted(
        dense_index.search(phrases_df, slop, lists).drop("doc_key").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, tables.MAX_BROADCAST_BYTES])
def test_handles_edge_case_documents_and_benchmark_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)
    item_tokens = words(1, 25)
    null_id_text = prose(2, 10)
    items = [
        (10, " ".join(item_tokens)),
        (9, " ".join(item_tokens[5:17])),
        (9, "Short ÉTÉ item"),
    ]
    items += [(None, null_id_text), (3, None), (4, "!")]
    contaminated_rows = [
        (100, f"{prose(3, 30)} {', '.join(item_tokens[:12])}. {prose(4, 5)}"),
        (100, f"{prose(3, 30)} {', '.join(item_tokens[:12])}. {prose(4, 5)}"),
        (101, f"{prose(5, 100_000)} {'_'.join(item_tokens)}"),
        (None, "a SHORT-ÉtÉ ITEM"),
        (102, null_id_text),
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, " ".join(item_tokens[:9])),
        (None, "short été item"),
        (None, "short été item"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, contaminated_rows + clean_rows))
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    assert sorted_rows(contamination(docs, benchmark)) == reference_contamination(
        contaminated_rows + clean_rows, items
    )
    assert sorted_rows(drop_contaminated(docs, benchmark)) == sorted_rows(
        with_conflicting_columns(make_corpus(spark, clean_rows))
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert sorted_rows(
        contamination(
            make_corpus(spark, ["two words"]), spark.createDataFrame([], ITEMS_SCHEMA)
        )
    ) == [(0, 2, 0, [])]
    assert (
        sorted_rows(
            contamination(
                make_corpus(spark, []),
                spark.createDataFrame([(1, "two words")], ITEMS_SCHEMA),
            )
        )
        == []
    )


def test_benchmark_overlap_matches_reference_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    docs = queries.read_documents(spark, input_dir).select("doc_id", "text").collect()
    items = spark.read.parquet(f"{input_dir}/benchmark.parquet").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in reference_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert sorted(queries.benchmark_overlap(spark, input_dir).collect()) == sorted(
        expected
    )
