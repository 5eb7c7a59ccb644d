"""SentencePiece BPE encoding and decoding, vectorized as merge rounds over flat arrays.

The distinct words in a batch of texts are flattened into one symbol array. Each round finds every word's
best-ranked pair (leftmost on ties), merges those pairs at once and compacts the array. Words with no
mergeable pair are removed, so later rounds process less data. Long words are first split between characters
that are never adjacent in any piece, so text without spaces takes as few rounds as prose.
"""

from __future__ import annotations

import heapq
import os
import re
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from panelwatch.llm.arrays import (
    to_binary_array,
    to_code_points,
    to_ragged_bytes,
    flat_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from panelwatch.llm.batches import map_column, map_texts

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker, and the decoded form of the unknown token.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Each round merges one pair per word, so the cost is quadratic in word length. Longer runs that cannot be
# split, such as a line of dashes, use a heap-based merge instead.
MAX_ROUND_SYMBOLS = 256

_SHORT_WORD_SYMBOLS = 32
_NO_MERGE = 2**30
_MAX_KEY = 2**63 - 1
_PROBE_TEXT = "  The  naïve\tTokenizers’ ﬁrst 1234 tests\n日本語 \U0001f9ea "
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model with byte fallback. Out-of-vocabulary characters map to ``size + code point``."""

    size: int
    end_id: int
    unknown_id: int
    character_ids: dict[int, int]
    byte_ids: np.ndarray
    neighbour_keys: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_pieces: np.ndarray
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, without BOS or EOS tokens."""
        words, word_offsets = _split_before_spaces(texts)
        data, offsets = to_ragged_bytes(words.dictionary)
        symbols = self._symbols(to_code_points(data.tobytes().decode()))
        offsets = lengths_to_offsets((data & 0xC0) != 0x80)[offsets]
        encoded_words = to_list_array(
            *self._fall_back_to_bytes(*self._merge(symbols, offsets))
        )
        ids, id_offsets = flat_lists(encoded_words.take(words.indices))
        return to_list_array(ids, id_offsets[word_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, offsets = flat_lists(id_lists)
        data, piece_offsets = to_ragged_bytes(self.surfaces.take(ids))
        is_byte = np.isin(ids, self.byte_ids)
        has_bytes = np.diff(lengths_to_offsets(is_byte)[offsets]) > 0
        # Strip the leading space added during encoding, but only if it comes from a normal piece.
        is_normal = ~is_byte & (ids != self.unknown_id)
        first_piece_idx = (
            np.searchsorted(piece_offsets, piece_offsets[offsets[:-1]], side="right")
            - 1
        )
        texts = []
        for row, raw in enumerate(
            to_binary_array(data, piece_offsets[offsets]).to_pylist()
        ):
            start, end = offsets[row : row + 2]
            text = (
                _decode_byte_runs(data, piece_offsets[start:], is_byte[start:end])
                if has_bytes[row]
                else raw.decode()
            )
            texts.append(
                text[1:]
                if text.startswith(" ") and is_normal[first_piece_idx[row]]
                else text
            )
        return pa.array(texts, pa.string())

    def _symbols(self, code_points: np.ndarray) -> np.ndarray:
        table = self.size + np.arange(
            max(code_points.max(initial=0), *self.character_ids) + 1
        )
        table[list(self.character_ids)] = list(self.character_ids.values())
        return table[code_points]

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's row in the pair tables, or -1 (the no-merge sentinel row) if it is absent."""
        keys = left << 32 | right
        rows = self.pair_keys.searchsorted(keys)
        return np.where(self.pair_keys[rows] == keys, rows, -1)

    def _cut_words(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word offsets, plus every position in a long word that no piece can span."""
        lengths = np.diff(offsets)
        positions = concat_ranges(
            offsets[:-1] + 1, np.where(lengths > _SHORT_WORD_SYMBOLS, lengths - 1, 0)
        )
        keys = symbols[positions - 1] << 32 | symbols[positions]
        split_points = positions[
            self.neighbour_keys[self.neighbour_keys.searchsorted(keys)] != keys
        ]
        return np.insert(offsets, offsets.searchsorted(split_points), split_points)

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to a ragged array of words until no mergeable pair remains."""
        merged = np.full(len(symbols), -1)
        split_points = self._cut_words(symbols, offsets)
        starts = split_points[:-1]
        lengths = np.diff(split_points)
        is_long = lengths > MAX_ROUND_SYMBOLS
        for start, length in zip(starts[is_long], lengths[is_long]):
            merged[start : start + length] = self._merge_long_word(
                symbols[start : start + length]
            )
        symbols = symbols[np.repeat(~is_long, lengths)]
        starts = starts[~is_long]
        lengths = lengths[~is_long]

        pairs = self._find_pairs(symbols, np.roll(symbols, -1))
        while len(symbols):
            bounds = lengths_to_offsets(lengths)
            pairs[bounds[1:] - 1] = -1
            best = np.minimum.reduceat(
                self.pair_ranks[pairs] << 32 | np.arange(len(pairs)), bounds[:-1]
            )
            done = best >> 32 == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            merged[concat_ranges(starts[done], lengths[done])] = symbols[drop_mask]

            left_idx = best[~done] & 0xFFFFFFFF
            symbols[left_idx] = self.pair_pieces[pairs[left_idx]]
            drop_mask[left_idx + 1] = True
            keep_idx = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_idx]
            pairs = pairs[keep_idx]
            starts = starts[~done]
            lengths = lengths[~done] - 1
            left_idx += lengths_to_offsets(lengths)[:-1] - bounds[:-1][~done]
            changed = np.concatenate([left_idx - 1, left_idx])
            pairs[changed] = self._find_pairs(
                symbols[changed], symbols.take(changed + 1, mode="wrap")
            )
        keep_mask = merged >= 0
        return merged[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Merge one word using a heap, in the same order as :meth:`_merge`. Consumed symbols are set to -1."""
        symbols, count = word.tolist(), len(word)
        prev_idx = list(range(-1, count))
        next_idx = list(range(1, count + 1))

        @cache
        def lookup_merge(left: int, right: int) -> tuple[int, int]:
            row = self._find_pairs(left, right)
            return int(self.pair_ranks[row]), int(self.pair_pieces[row])

        def get_merge_at(pos: int) -> tuple[int, int]:
            has_pair = pos >= 0 and symbols[pos] >= 0 and next_idx[pos] < count
            return (
                lookup_merge(symbols[pos], symbols[next_idx[pos]])
                if has_pair
                else (_NO_MERGE, -1)
            )

        heap = np.sort(
            self.pair_ranks[self._find_pairs(word[:-1], word[1:])] << 32
            | np.arange(count - 1)
        ).tolist()
        while heap and heap[0] >> 32 < _NO_MERGE:
            queued_rank, left = divmod(heapq.heappop(heap), 2**32)
            rank, piece = get_merge_at(left)
            if rank == queued_rank:
                right = next_idx[left]
                symbols[left], symbols[right] = piece, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for pos in (prev_idx[left], left):
                    if (rank := get_merge_at(pos)[0]) < _NO_MERGE:
                        heapq.heappush(heap, rank << 32 | pos)
        return symbols

    def _fall_back_to_bytes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each out-of-vocabulary character with the pieces for its UTF-8 bytes."""
        is_unknown = symbols >= self.size
        code_points = (symbols[is_unknown] - self.size).astype(np.uint32)
        widths = np.ones(len(symbols), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, side="right"
        )
        ids = np.repeat(symbols, widths).astype(np.int32)
        encoded = code_points.tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_unknown, widths)] = self.byte_ids[
            np.frombuffer(encoded, np.uint8)
        ]
        return ids, lengths_to_offsets(widths)[offsets]


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a SentencePiece model, by default from ``$TOKENIZER_DIR``. Only the driver reads the file.

    Raises ``ValueError`` unless it is a BPE model with byte fallback, no cross-word pieces and no normalization.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    vocab = processor.id_to_piece(list(range(processor.get_piece_size())))
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    special = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    special |= {
        piece_id: b""
        for piece_id in range(len(vocab))
        if processor.is_control(piece_id)
    }
    special[processor.unk_id()] = UNKNOWN_SURFACE.encode()
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(vocab)
        if piece_id not in special
    }

    pairs = sorted(
        (ids[piece[:split]] << 32 | ids[piece[split:]], piece_id)
        for piece, piece_id in ids.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    )
    keys, merged_ids = np.array([*pairs, (_MAX_KEY, -1)]).T.copy()
    neighbours = {
        ids[a] << 32 | ids[b]
        for piece in ids
        for a, b in pairwise(piece)
        if a in ids and b in ids
    }
    ranks = np.unique(
        np.negative(processor.get_score(merged_ids[:-1].tolist())), return_inverse=True
    )[1]
    surfaces = [
        special.get(piece_id, piece.replace(SPACE_MARK, " ").encode())
        for piece_id, piece in enumerate(vocab)
    ]
    model = PieceModel(
        size=len(vocab),
        end_id=processor.eos_id(),
        unknown_id=processor.unk_id(),
        character_ids={
            ord(piece.replace(SPACE_MARK, " ")): piece_id
            for piece, piece_id in ids.items()
            if len(piece) == 1
        },
        byte_ids=np.array(byte_ids),
        neighbour_keys=np.array([*sorted(neighbours), _MAX_KEY]),
        pair_keys=keys,
        pair_ranks=np.append(ranks, _NO_MERGE),
        pair_pieces=merged_ids,
        surfaces=pa.array(surfaces, pa.large_binary()),
    )
    spans_words = any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids)
    if spans_words or model.encode(pa.array([_PROBE_TEXT])).to_pylist() != [
        processor.encode(_PROBE_TEXT)
    ]:
        raise ValueError(
            f"{path} is not a BPE model with byte fallback, word-bound pieces and no normalization"
        )
    return model


def encode(model: PieceModel, text: Column | str = "text") -> Column:
    """Encode a text column as token ids, matching sentencepiece. Null or empty text yields an empty array."""
    return map_texts(model.encode, text, "array<int>", streamed=True)


def decode(model: PieceModel, ids: Column | str = "ids") -> Column:
    """Decode a column of token ids to text, matching sentencepiece.

    Null ids are skipped, a null list yields an empty string, and an out-of-vocabulary id raises an error.
    """
    return map_column(model.decode, ids, "string")


def round_trip(model: PieceModel, text: Column | str = "text") -> Column:
    """Return a struct of the ``ids`` from :func:`encode` and their ``decoded`` text, using a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    return map_texts(
        encode_and_decode,
        text,
        "struct<ids: array<int>, decoded: string>",
        streamed=True,
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each non-empty text with a space and split before each run of spaces; no piece spans these splits."""
    prefixed = [
        " " + text.replace(SPACE_MARK, " ") if text else ""
        for text in texts.to_pylist()
    ]
    data, offsets = to_ragged_bytes(pa.array(prefixed, pa.large_string()))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    split_points = np.flatnonzero(is_boundary)
    return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def _decode_byte_runs(
    data: np.ndarray, piece_offsets: np.ndarray, is_byte: np.ndarray
) -> str:
    """Decode each run of byte pieces separately, replacing every invalid UTF-8 byte with U+FFFD."""
    run_offsets = piece_offsets[
        lengths_to_offsets([len(list(run)) for _, run in groupby(is_byte.tolist())])
    ]
    runs = to_binary_array(data, run_offsets).to_pylist()
    return _ESCAPED_BYTE.sub(
        "\ufffd", "".join(run.decode(errors="surrogateescape") for run in runs)
    )
