from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from panelwatch.llm import queries, toxicity
from panelwatch.llm.arrays import lengths_to_offsets
from panelwatch.llm.labels import sample_labelled_texts
from panelwatch.llm.recurrent import AttentiveGru
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_corpus,
    insulting,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_corpus(
        spark,
        [
            (insulting if seed % 4 == 0 else prose)(seed, 10 + seed)
            for seed in range(240)
        ],
    )
    return toxicity.fit_toxicity(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic"), steps=60
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentiveGru(3, 2, rng)
    network.weights = {
        name: rng.normal(size=value.shape) for name, value in network.weights.items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    targets = np.array([1.0, 0.0, 1.0])
    mask = np.arange(5)[:, None] < np.array([5, 2, 1])

    def compute_loss() -> float:
        logits = network.logits(inputs, mask)
        return np.mean(np.logaddexp(0, logits) - targets * logits)

    weight_grads, input_grads = network.gradients(inputs, mask, targets)
    for values, expected in [
        *((network.weights[name], weight_grads[name]) for name in weight_grads),
        (inputs, input_grads),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                expected[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_every_word():
    lengths = np.array([0, 1, 127, 128, 129, 224, 225, 1000])
    offsets = lengths_to_offsets(lengths)
    windows = toxicity.build_sliding_windows(offsets)
    assert np.diff(windows.offsets).tolist() == [0, 1, 1, 1, 2, 2, 3, 11]
    for text_index in range(1, len(lengths)):
        window_slice = slice(*windows.offsets[text_index : text_index + 2])
        starts = windows.starts[window_slice]
        ends = windows.starts[window_slice] + windows.lengths[window_slice]
        assert (starts[0], ends[-1]) == tuple(offsets[text_index : text_index + 2])
        assert (
            ends[:-1] - starts[1:] >= toxicity.WINDOW_WORDS - toxicity.STRIDE_WORDS
        ).all()


def test_unseen_texts_are_classified_accurately(model):
    toxic_scores = model.scores(
        pa.array([insulting(seed, seed - 990) for seed in range(1000, 1200)])
    ).to_numpy()
    clean_scores = model.scores(
        pa.array([prose(seed, seed - 1990) for seed in range(2000, 2200)])
    ).to_numpy()
    assert (toxic_scores >= toxicity.THRESHOLD).mean() >= 0.98
    assert (clean_scores < toxicity.THRESHOLD).mean() >= 0.99


def test_character_features_generalize_to_unseen_spellings(model):
    spelling_variants = pa.array(
        [insulting(seed, 80, ["grumbexxx", "SNARQYEST"]) for seed in range(3000, 3020)]
    )
    assert (
        model.scores(spelling_variants).to_numpy() >= toxicity.THRESHOLD
    ).mean() >= 0.9


def test_detects_insult_anywhere_in_long_text(spark, model):
    filler = prose(1, 150) + " "
    insult = insulting(2, 30) + " "
    texts = [
        filler * 2000,
        insult + filler * 2000,
        filler * 1000 + insult + filler * 1000,
        filler * 2000 + insult,
    ]
    scored = toxicity.score_toxicity(make_corpus(spark, texts), model)
    assert sorted_rows(scored.select("doc_id", "predicted")) == [
        (0, 0),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, prose(5, 20)),
        (50, prose(6, 20)),
        (50, prose(6, 20)),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*clean_rows, (50, insulting(7, 20))])
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == len(clean_rows) + 1 and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.score for row in scored if row.text in (None, "", " ", "?!")} == {0.0}
    assert sorted_rows(toxicity.drop_toxic(docs, model)) == sorted_rows(
        with_conflicting_columns(make_corpus(spark, clean_rows))
    )
    assert toxicity.score_toxicity(make_corpus(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, None), (None, 0)]])
def test_predicts_non_toxic_when_training_class_is_missing(spark, labels):
    docs = make_corpus(spark, [prose(1, 30), insulting(2, 30)])
    model = toxicity.fit_toxicity(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert (
        sorted_rows(toxicity.score_toxicity(docs, model).select("score", "predicted"))
        == [(0.5, 0)] * 2
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, [prose(seed, 20) for seed in range(60)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, "toxic", max_rows=10, max_bytes=10**6
    )
    assert sampled_labels.tolist() == [0] * 10 + [1] * 10
    assert (
        sample_labelled_texts(
            docs.repartition(7), labels.repartition(5), "toxic", 10, 10**6
        )[0]
        == texts
    )
    texts, sampled_labels = sample_labelled_texts(
        docs, labels, "toxic", max_rows=10, max_bytes=400
    )
    assert (
        0
        < sum(
            len(text.encode())
            for text, label in zip(texts.to_pylist(), sampled_labels)
            if label
        )
        <= 400
    )


def test_held_out_sample_scores_meet_minimum_auc(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    rows = queries.toxicity_scores(spark, input_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    true_labels = dict(
        spark.read.parquet(f"{input_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
