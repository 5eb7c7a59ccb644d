"""Ragged arrays, hashes and words: what the operators' tasks share.

A ragged array is one flat array of values and ``offsets``; row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_IS_WORD_BYTE = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))


class TokenizedTexts(NamedTuple):
    """The words of some texts. Each occurrence is a number in ``distinct``, and ``offsets`` delimit the texts."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of rows with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_ragged_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Strings or binary values without nulls, as ragged bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as a ragged array. A null list is empty, and null elements are left out."""
    values = lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return values.drop_null().to_numpy(), offsets


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one binary value per row."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A ragged array as one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(text: str) -> np.ndarray:
    """The Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values = values ^ (values >> shift)
        values *= multiplier
    return values ^ (values >> 31)


class RollingHash:
    """A polynomial hash modulo 2**64 that gives any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        terms = (values.astype(np.uint64) + 1) * _compute_powers(
            GOLDEN_GAMMA, len(values)
        )
        np.cumsum(terms, out=self._prefixes[1:])
        self._unshift = _compute_powers(pow(GOLDEN_GAMMA, -1, 2**64), len(values) + 1)

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """The hashes of ``values[start:end]``. Equal spans hash alike wherever they lie."""
        return mix64(
            (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, offsets = to_ragged_bytes(strings)
    return RollingHash(data).spans(offsets[:-1], offsets[1:])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """The lower-cased words of texts: runs of ASCII letters, digits and characters beyond ASCII."""
    data, offsets = to_ragged_bytes(pc.utf8_lower(texts))
    inside = np.frombuffer(data.tobytes().translate(_IS_WORD_BYTE), bool)
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = inside[1:] & inside[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(inside & ~continues[:-1])
    ends = np.flatnonzero(inside & ~continues[1:]) + 1
    words = to_binary_array(
        data[inside], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def count_within_rows(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct values in rising order, how often each occurs, and the offsets of both."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    firsts = np.flatnonzero(is_first)
    return values[firsts[:-1]], np.diff(firsts), np.searchsorted(firsts, offsets)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
