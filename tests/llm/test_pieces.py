from __future__ import annotations

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwatch.llm import pieces, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "e",
    "th",
    "ing",
    "=",
    "-",
    "\n",
    "\r",
    "<s>",
    "<0x41>",
    "é",
    "梦",
    "\U0001f9ea",
]


@pytest.fixture(scope="module")
def model():
    return pieces.load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    model, library, texts
):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert model.decode(ids).to_pylist() == [
        library.decode(row) for row in ids.to_pylist()
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.integers(0, 275) | st.sampled_from([0, 1, 2, 35, 28705]), max_size=12
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, rows):
    assert model.decode(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_repeated_characters_and_long_words_merge_leftmost_first(model, library):
    lengths = [
        *range(1, 40),
        *range(pieces.MAX_ROUND_SYMBOLS - 3, pieces.MAX_ROUND_SYMBOLS + 3),
        20_001,
    ]
    texts = [
        pattern * length + "x"
        for pattern in (" ", "a", "=", "ab")
        for length in lengths
    ]
    texts += [
        prose(seed, count).replace(" ", "")
        for seed, count in enumerate([40, 64, 70, 30_000])
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_text_without_spaces_avoids_long_word_fallback(model, library, monkeypatch):
    monkeypatch.delattr(pieces.PieceModel, "_merge_long_word")
    texts = [
        base64.b64encode(random.Random(1).randbytes(30_000)).decode(),
        "日本語の文章。" * 500,
        "1234567890" * 300,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encoding_every_vocabulary_piece_matches_sentencepiece(model, library):
    texts = library.id_to_piece(list(range(model.size)))
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, model, library):
    docs = with_conflicting_columns(
        make_corpus(
            spark, [*EDGE_CASE_TEXTS, prose(1, 600_000), (None, "same"), (None, "same")]
        )
    )
    rows = (
        docs.withColumn("ids", pieces.encode(model))
        .withColumn("decoded", pieces.decode(model))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(
        row.ids == library.encode(row.text or "") and row.decoded == (row.text or "")
        for row in rows
    )
    assert make_corpus(spark, []).select(pieces.encode(model)).collect() == []


def test_invalid_utf8_decodes_to_replacement_character(spark, model):
    # The malformed text is synthetic test data.
    malformed = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert malformed.select(pieces.round_trip(model)).first()[0].decoded == "a\ufffdb"


def test_null_ids_are_skipped(spark, model):
    ids = spark.createDataFrame([(None,), ([None, 272, None],)], "ids array<int>")
    assert sorted(row[0] for row in ids.select(pieces.decode(model)).collect()) == [
        "",
        "the",
    ]


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        row.doc_id: library.encode(row.text)
        for row in queries.read_documents(spark, sample_dir).collect()
    }
    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in sorted(encoded.items())
    ]
