from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from panelwatch.llm import winnowing
from panelwatch.llm.arrays import RollingHash, to_code_points
from panelwatch.llm.winnowing import (
    format_fingerprint,
    fingerprint,
    fingerprint_similarity,
    find_shared_fingerprints,
    winnow,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)


def reference_fingerprints(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    ngrams = [
        text[start : start + gram]
        for start in range(max(len(text) - gram + 1, bool(text)))
    ]
    hashes = [
        int(RollingHash(to_code_points(ngram)).spans([0], [len(ngram)])[0])
        for ngram in ngrams
    ]
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, bool(text)))
    ]
    selected_positions = {
        min(positions, key=lambda pos: (hashes[pos], -pos)) for positions in windows
    }
    return [(hashes[pos], pos) for pos in sorted(selected_positions)]


@given(st.text("ab\U0001f600", max_size=90), st.integers(1, 6), st.integers(1, 20))
def test_selects_rightmost_minimum_hash_per_window(text, gram, window):
    assert list(zip(*winnow(text, gram, window))) == reference_fingerprints(
        text, gram, window
    )


@given(
    st.lists(st.text(max_size=40), min_size=4, max_size=4),
    st.text(min_size=12, max_size=12),
)
def test_passage_at_guarantee_threshold_shares_fingerprint_at_same_offset(
    affixes, passage
):
    fingerprints_a, fingerprints_b = (
        {
            (hash_value, pos - len(prefix))
            for hash_value, pos in zip(
                *winnow(prefix + passage + suffix, gram=5, window=8)
            )
        }
        for prefix, suffix in (affixes[:2], affixes[2:])
    )
    assert any(0 <= pos < 8 for _, pos in fingerprints_a & fingerprints_b)


@pytest.mark.parametrize("window", [9, 300])
def test_chunked_winnowing_matches_reference(monkeypatch, window):
    text = prose(1, 150) + "a" * 400
    monkeypatch.setattr(winnowing, "_WINDOWS_AT_ONCE", 7)
    assert list(zip(*winnow(text, 4, window))) == reference_fingerprints(
        text, 4, window
    )


def test_fingerprints_cover_long_text_at_expected_density(spark):
    text = prose(1, 500_000)
    positions = make_corpus(spark, [text]).select(fingerprint()).first()[0].positions
    assert (
        np.diff([-1, *positions, len(text) - winnowing.GRAM + 1]).max()
        <= winnowing.WINDOW
    )
    assert len(positions) / len(text) == pytest.approx(
        2 / (winnowing.WINDOW + 1), rel=0.02
    )


def test_fingerprint_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (prose(seed, 2000) for seed in range(3))
    pairs = [
        (0, text_a, text_a),
        (1, text_a + text_b, text_a + text_c),
        (2, text_a, text_b),
        (3, None, ""),
        (4, "", text_a),
    ]
    texts = spark.createDataFrame(pairs, "number int, a string, b string")
    fingerprints = texts.select(
        "number", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    similarities = [
        row[1]
        for row in sorted(
            fingerprints.select(
                "number", fingerprint_similarity(col("a"), col("b"))
            ).collect()
        )
    ]
    assert similarities == [1.0, pytest.approx(1 / 3, abs=0.04), 0.0, 1.0, 0.0]


def test_shared_passage_maps_to_position_in_first_document(spark):
    passage = prose(9, 30)[: winnowing.GRAM + winnowing.WINDOW - 1]
    texts = [
        prose(0, 80),
        *(f"{prose(seed, 20 * seed)}{seed}{passage}{seed}" for seed in (1, 2, 3)),
        None,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*texts, (3, texts[3]), (None, passage)])
    )
    matches = find_shared_fingerprints(docs).collect()
    assert {(row.doc_id, row.first_doc_id) for row in matches} == {
        (2, 1),
        (3, 1),
    } and len(set(matches)) == len(matches)
    for doc_id, position, _, first_position in matches:
        assert position - texts[doc_id].index(passage) == first_position - texts[
            1
        ].index(passage)


def test_fingerprinting_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_TEXTS, (None, prose(1, 40)), (None, prose(1, 40))]
        )
    )
    rows = (
        docs.withColumn("prints", fingerprint())
        .select("text", format_fingerprint(col("prints")))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for text, formatted in rows:
        expected = reference_fingerprints(text or "", winnowing.GRAM, winnowing.WINDOW)
        assert formatted == ",".join(
            f"{pos}:{hash_value:X}" for hash_value, pos in expected
        )
    assert make_corpus(spark, []).select(fingerprint()).collect() == []
