"""Score toxicity with a recurrent network over overlapping windows of each text.

Each word is represented both as a whole and by its character n-grams, which generalize to spellings
unseen in training. Each representation has a learned embedding and a smoothed log-odds ratio between
toxic and clean examples; the ratios make a few dozen toxic examples sufficient. Window scores are
max-pooled in both training and inference, so only document-level labels are needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelwatch.llm.arrays import (
    RollingHash,
    TokenizedTexts,
    count_within_rows,
    to_ragged_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    sigmoid,
    split_words,
)
from panelwatch.llm.batches import map_texts
from panelwatch.llm.labels import sample_labelled_texts
from panelwatch.llm.recurrent import Adam, AttentiveGru

THRESHOLD = 0.7

WINDOW_WORDS = 128
STRIDE_WORDS = 96
NGRAM_BYTES = (4, 6)

_ODDS_BITS = 21
_EMBEDDING_ROWS = 2**16
_EMBEDDING_WIDTH = 4
_HIDDEN_SIZE = 12
_WINDOWS_AT_ONCE = 512
_WORDS_PER_CHUNK = 8192

_NUM_FOLDS = 8
_TEXTS_PER_STEP = (20, 12)
_NETWORK_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.1
_PRIOR_TEXTS = 3.0


class HashedWordFeatures(NamedTuple):
    """Hashed features of distinct words: one bucket per word and a ragged array of buckets for its n-grams."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> HashedWordFeatures:
        """Select the features for the given word ids."""
        lengths = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return HashedWordFeatures(
            self.words[word_ids],
            self.grams[concat_ranges(self.offsets[word_ids], lengths)],
            lengths_to_offsets(lengths),
        )


class Windows(NamedTuple):
    """Spans of tokens. ``offsets`` delimit the windows of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def padded(self, window_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' token positions as a padded (step, window) matrix, with a mask of valid entries."""
        steps = np.arange(self.lengths[window_indices].max())[:, None]
        mask = steps < self.lengths[window_indices]
        return self.starts[window_indices] + steps * mask, mask


@dataclass
class ToxicityModel:
    """The network with its embedding and log-odds tables. It takes about 5 MB regardless of corpus size."""

    network: AttentiveGru
    embeddings: np.ndarray
    log_odds: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's maximum toxicity probability across windows, or 0 if it has no words."""
        tokens = split_words(texts)
        features = hash_word_features(tokens.distinct)
        vectors = self.vectors(features, _log_odds_features(self.log_odds, features))
        windows = build_sliding_windows(tokens.offsets)
        scores = np.zeros(len(texts))
        np.maximum.at(
            scores,
            offsets_to_row_indices(windows.offsets),
            sigmoid(self.window_logits(vectors, tokens.numbers, windows)),
        )
        return pa.array(scores)

    def vectors(
        self, features: HashedWordFeatures, odds_features: np.ndarray
    ) -> np.ndarray:
        """Build each word's input vector from its embedding, mean n-gram embedding and two log-odds features."""
        word_embeddings = self.embeddings[:, features.words % _EMBEDDING_ROWS]
        ngram_indices = features.grams % _EMBEDDING_ROWS
        ngram_sums = np.array(
            [
                np.add.reduceat(column.take(ngram_indices), features.offsets[:-1])
                for column in self.embeddings
            ]
        )
        return np.ascontiguousarray(
            np.vstack(
                [
                    word_embeddings,
                    ngram_sums / np.diff(features.offsets),
                    odds_features.T,
                ]
            ).T,
            np.float32,
        )

    def window_logits(
        self, vectors: np.ndarray, word_ids: np.ndarray, windows: Windows
    ) -> np.ndarray:
        """Compute the logit of every window, batching by length to minimize padding."""
        logits = np.empty(len(windows.starts))
        length_order = np.argsort(windows.lengths, kind="stable")
        for start in range(0, len(length_order), _WINDOWS_AT_ONCE):
            window_indices = length_order[start : start + _WINDOWS_AT_ONCE]
            positions, mask = windows.padded(window_indices)
            logits[window_indices] = self.network.logits(
                vectors.take(word_ids[positions], axis=0), mask
            )
        return logits


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_rows: int = 3000,
    max_bytes: int = 8 * 2**20,
    steps: int = 120,
) -> ToxicityModel:
    """Train on documents labelled 0 or 1, sampling at most ``max_rows`` and ``max_bytes`` per class.

    If either class has no examples, training is skipped and the model scores every text with words as 0.5.
    """
    return train(
        *sample_labelled_texts(docs, labels, label_col, max_rows, max_bytes), steps
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 at or above the threshold. Requires no shuffle.

    The score depends only on the text, which is never truncated. A null text or one without words scores 0.
    All rows are kept, including duplicates.
    """
    scored_df = docs.withColumn("score", map_texts(model.scores, "text", "double"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that :func:`score_toxicity` scores below the threshold, without adding columns."""
    return docs.where(map_texts(model.scores, "text", "double") < threshold)


def build_sliding_windows(offsets: np.ndarray) -> Windows:
    """Build overlapping windows covering every word. Each text's last window is aligned to its end."""
    word_counts = np.diff(offsets)
    window_counts = np.where(
        word_counts > 0,
        1 + -(-np.maximum(word_counts - WINDOW_WORDS, 0) // STRIDE_WORDS),
        0,
    )
    window_offsets = lengths_to_offsets(window_counts)
    text_indices = offsets_to_row_indices(window_offsets)
    lengths = np.minimum(word_counts, WINDOW_WORDS)[text_indices]
    starts = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS,
        word_counts[text_indices] - lengths,
    )
    return Windows(offsets[text_indices] + starts, lengths, window_offsets)


def hash_word_features(vocab: pa.Array) -> HashedWordFeatures:
    """Hash each word and its byte n-grams, after padding the word with a space on each side."""
    chunks = (
        vocab[start : start + _WORDS_PER_CHUNK]
        for start in range(0, len(vocab) + 1, _WORDS_PER_CHUNK)
    )
    word_buckets, ngram_buckets, ngram_counts = map(
        np.concatenate, zip(*map(_compute_hash_slots, chunks))
    )
    return HashedWordFeatures(
        word_buckets, ngram_buckets, lengths_to_offsets(ngram_counts)
    )


def _compute_hash_slots(vocab: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = to_ragged_bytes(vocab)
    hashes = RollingHash(
        np.insert(data, np.concatenate([offsets[:-1], offsets[1:]]), ord(" "))
    )
    offsets = lengths_to_offsets(np.diff(offsets) + 2)

    def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (hashes.spans(starts, ends) >> (64 - _ODDS_BITS)).astype(np.int32)

    word_lengths = np.diff(offsets) - 2
    starts = concat_ranges(offsets[:-1], word_lengths)
    word_ends = np.repeat(offsets[1:], word_lengths)
    ngram_buckets = np.column_stack(
        [
            hash_spans(starts, np.minimum(starts + size, word_ends))
            for size in NGRAM_BYTES
        ]
    )
    return (
        hash_spans(offsets[:-1], offsets[1:]),
        ngram_buckets.ravel(),
        word_lengths * len(NGRAM_BYTES),
    )


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
) -> ToxicityModel:
    """Fit a model by mini-batch gradient descent on the highest-scoring window of each text."""
    rng = np.random.default_rng(seed)
    network = AttentiveGru(2 * _EMBEDDING_WIDTH + 2, _HIDDEN_SIZE, rng)
    embeddings = np.zeros((_EMBEDDING_WIDTH, _EMBEDDING_ROWS), np.float32)
    tokens = split_words(texts)
    class_indices = [
        np.flatnonzero((labels == label) & (np.diff(tokens.offsets) > 0))
        for label in (0, 1)
    ]
    if not all(len(indices) for indices in class_indices):
        network.weights["heads"][:] = 0
        return ToxicityModel(network, embeddings, np.zeros(2**_ODDS_BITS, np.float16))

    features = hash_word_features(tokens.distinct)
    folds = np.arange(len(labels)) % _NUM_FOLDS
    log_odds, odds_by_fold = _cross_fit_log_odds(tokens, features, labels, folds)
    model = ToxicityModel(network, embeddings, log_odds)
    optimizer = Adam(network.weights)
    for step in range(steps):
        batch = np.concatenate(
            [
                rng.choice(indices, size)
                for indices, size in zip(class_indices, _TEXTS_PER_STEP)
            ]
        )
        lengths = np.diff(tokens.offsets)[batch]
        word_fold_keys = tokens.numbers[
            concat_ranges(tokens.offsets[batch], lengths)
        ] * _NUM_FOLDS + np.repeat(folds[batch], lengths)
        unique_keys, word_ids = np.unique(word_fold_keys, return_inverse=True)
        batch_features = features.take(unique_keys // _NUM_FOLDS)
        vectors = model.vectors(
            batch_features,
            odds_by_fold[unique_keys % _NUM_FOLDS, unique_keys // _NUM_FOLDS],
        )

        windows = build_sliding_windows(lengths_to_offsets(lengths))
        window_order = np.lexsort(
            [
                model.window_logits(vectors, word_ids, windows),
                offsets_to_row_indices(windows.offsets),
            ]
        )
        positions, mask = windows.padded(window_order[windows.offsets[1:] - 1])
        gradients, input_gradients = network.gradients(
            vectors[word_ids[positions]], mask, labels[batch]
        )

        lr_decay = min(1.0, 2 * (1 - step / steps))
        optimizer.step(gradients, _NETWORK_LEARNING_RATE * lr_decay)
        window_features = batch_features.take(word_ids[positions[mask]])
        _update_embeddings(
            embeddings,
            window_features,
            -_EMBEDDING_LEARNING_RATE * lr_decay * input_gradients[mask].T,
        )
    return model


def _cross_fit_log_odds(
    tokens: TokenizedTexts,
    features: HashedWordFeatures,
    labels: np.ndarray,
    folds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash bucket's log-odds over all texts, and out-of-fold word features for each fold.

    Out-of-fold features prevent target leakage, which would make the network rely too heavily on the log-odds.
    """
    text_word_ids, _, offsets = count_within_rows(tokens.numbers, tokens.offsets)
    text_indices = offsets_to_row_indices(offsets)

    def count_by_bucket(text_mask: np.ndarray) -> np.ndarray:
        counts = np.empty((2, 2**_ODDS_BITS), np.float32)
        for label in (0, 1):
            word_ids, doc_freqs = np.unique(
                text_word_ids[(text_mask & (labels == label))[text_indices]],
                return_counts=True,
            )
            class_features = features.take(word_ids)
            counts[label] = np.bincount(class_features.words, doc_freqs, 2**_ODDS_BITS)
            counts[label] += np.bincount(
                class_features.grams,
                np.repeat(doc_freqs, np.diff(class_features.offsets)),
                2**_ODDS_BITS,
            )
        return counts

    totals = count_by_bucket(np.ones(len(labels), bool))
    prior = _PRIOR_TEXTS * totals.sum(axis=1, keepdims=True) / totals.sum()

    def to_log_odds(counts: np.ndarray) -> np.ndarray:
        clean, toxic = 1 + counts / prior
        return np.log(toxic / clean)

    odds_by_fold = [
        _log_odds_features(
            to_log_odds(totals - count_by_bucket(folds == fold)), features
        )
        for fold in range(_NUM_FOLDS)
    ]
    return to_log_odds(totals).astype(np.float16), np.stack(odds_by_fold)


def _log_odds_features(
    log_odds: np.ndarray, features: HashedWordFeatures
) -> np.ndarray:
    """Return each word's own and maximum n-gram log-odds, clipped at 0, scaled, and squared to suppress noise."""
    max_ngram_log_odds = np.maximum.reduceat(
        log_odds.take(features.grams).astype(np.float32), features.offsets[:-1]
    )
    return np.square(
        np.maximum(
            np.column_stack([log_odds.take(features.words), max_ngram_log_odds]), 0
        )
        / 3
    )


def _update_embeddings(
    embeddings: np.ndarray, features: HashedWordFeatures, updates: np.ndarray
) -> None:
    ngram_counts = np.diff(features.offsets)
    for column, word_updates, ngram_updates in zip(
        embeddings, updates, updates[_EMBEDDING_WIDTH:]
    ):
        np.add.at(column, features.words % _EMBEDDING_ROWS, word_updates)
        np.add.at(
            column,
            features.grams % _EMBEDDING_ROWS,
            np.repeat(np.float32(ngram_updates / ngram_counts), ngram_counts),
        )
