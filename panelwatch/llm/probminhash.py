"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020) and probability Jaccard similarity.

The signatures estimate the probability Jaccard index, which is the ordinary Jaccard index for equal weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from panelwatch.llm.arrays import (
    GOLDEN_GAMMA,
    RollingHash,
    count_within_rows,
    flat_lists,
    hash_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
)

SHINGLES_TYPE = "struct<hashes: array<bigint>, weights: array<float>>"

_EMPTY_REGISTER = np.uint64(np.float32(np.inf).view(np.uint32)) << np.uint64(32)
_COLUMNS_PER_CHUNK = 2048


class Shingles(NamedTuple):
    """The distinct shingle hashes of each text and their weights, stored as ragged arrays."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of the text at ``index``."""
        start, end = self.offsets[index : index + 2]
        return self.hashes[start:end], self.weights[start:end]

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow array of ``SHINGLES_TYPE``."""
        columns = [
            to_list_array(values, self.offsets)
            for values in (self.hashes.view(np.int64), self.weights)
        ]
        return pa.StructArray.from_arrays(columns, ["hashes", "weights"])


def shingles_from_arrow(column: pa.Array) -> Shingles:
    """Build :class:`Shingles` from an Arrow array of ``SHINGLES_TYPE``."""
    (hashes, offsets), (weights, _) = map(flat_lists, column.flatten())
    return Shingles(hashes.view(np.uint64), weights, offsets)


def build_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Build shingles of ``shingle_size`` words, weighted by 1 + ln(count) so repeated phrases do not dominate.

    A shorter text yields a single shingle, and a text without words yields none.
    """
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = starts + np.repeat(np.minimum(lengths, shingle_size), counts)
    hashes = RollingHash(hash_strings(words.distinct)[words.numbers]).spans(
        starts, ends
    )
    hashes, frequencies, offsets = count_within_rows(hashes, lengths_to_offsets(counts))
    return Shingles(hashes, 1 + np.log(frequencies.astype(np.float32)), offsets)


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the shingle with the earliest arrival time in each register.

    Each shingle is a Poisson process, seeded by its hash and with its weight as the rate, whose arrivals go to
    random registers. It stops once its time passes the text's largest register value, since it can no longer
    update any register. Two texts match in a register with a probability equal to their similarity.
    """
    registers = np.full((len(shingles.offsets) - 1, num_registers), _EMPTY_REGISTER)
    hashes = shingles.hashes
    weights = shingles.weights
    text_idx = offsets_to_row_indices(shingles.offsets)
    last_times = np.zeros(len(hashes), np.float32)
    num_drawn = 0
    while len(hashes):
        # Short texts have few shingles that each need many arrivals, so later passes draw several at once.
        batch_size = 1 + num_drawn // 3
        draws = mix64(
            hashes
            + np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
            * GOLDEN_GAMMA
        )
        uniform = ((draws >> 40).astype(np.int32).astype(np.float32) + 0.5) * 2**-24
        times = last_times - np.cumsum(np.log(uniform), axis=0) / weights
        register_idx = text_idx * num_registers + (
            (draws & 0xFFFFFFFF) * num_registers >> 32
        ).view(np.int64)
        # Positive floats sort like their bit patterns, so one minimum keeps both the time and the shingle hash.
        arrivals = times.view(np.uint32).astype(np.uint64) << 32 | hashes & 0xFFFFFFFF
        np.minimum.at(registers.ravel(), register_idx.ravel(), arrivals.ravel())

        stop_times = (registers.max(axis=1) >> 32).astype(np.uint32).view(np.float32)
        active = np.flatnonzero(times[-1] < stop_times[text_idx])
        hashes = hashes[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        num_drawn += batch_size
    return registers.astype(np.uint32)


def compute_band_keys(
    shingles: Shingles, num_bands: int, rows_per_band: int
) -> pa.Array:
    """Compute one LSH bucket key per band for each text. Texts without shingles get no keys."""
    has_shingles = np.diff(shingles.offsets) > 0
    bands = compute_signatures(shingles, num_bands * rows_per_band)[
        has_shingles
    ].reshape(-1, num_bands, rows_per_band)
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + bands[:, :, row])
    return to_list_array(
        keys.ravel().view(np.int64), lengths_to_offsets(has_shingles * num_bands)
    )


def probability_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact similarity: the sum over shared shingles i of 1 / sum_j max(a_j / a_i, b_j / b_i).

    After sorting by a / b, the maximum is the a-term for all later shingles and the b-term for earlier ones.
    """
    _, left_idx, right_idx = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    a = left[1][left_idx].astype(float)
    b = right[1][right_idx].astype(float)
    order = np.argsort(a / b)
    a, b = a[order], b[order]
    a_suffix_sum = left[1].sum(dtype=float) - np.cumsum(a)
    b_prefix_sum = right[1].sum(dtype=float) - b.sum() + np.cumsum(b)
    return float(np.sum(1 / (a_suffix_sum / a + b_prefix_sum / b)))


def similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return a matrix of upper bounds on pairwise text similarity. The bounds are exact for equal weights.

    If shared shingles make up fractions s and t of two texts' total weights, the bound is 1 / (1/s + 1/t - 1).
    """
    num_texts = len(shingles.offsets) - 1
    text_idx = offsets_to_row_indices(shingles.offsets)
    normalized_weights = (
        shingles.weights / np.bincount(text_idx, shingles.weights, num_texts)[text_idx]
    )
    order = np.argsort(shingles.hashes)
    doc_freqs = np.unique(shingles.hashes[order], return_counts=True)[1]
    order = order[np.repeat(doc_freqs > 1, doc_freqs)]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])

    overlap = np.zeros((num_texts, num_texts), np.float32)
    for chunk_start in range(0, len(column_offsets) - 1, _COLUMNS_PER_CHUNK):
        offsets = column_offsets[chunk_start : chunk_start + _COLUMNS_PER_CHUNK + 1]
        shingle_idx = order[offsets[0] : offsets[-1]]
        matrix = np.zeros((num_texts, len(offsets) - 1), np.float32)
        matrix[text_idx[shingle_idx], offsets_to_row_indices(offsets)] = (
            normalized_weights[shingle_idx]
        )
        overlap += matrix @ np.sign(matrix).T
    product = overlap * overlap.T
    return product / np.maximum(
        overlap + overlap.T - product, np.finfo(np.float32).tiny
    )
