"""Detect license notices using conditional compression, then verify them by word-level alignment.

Candidates are spans of text around license keywords. Each span is compressed with every template as a
zstandard raw dictionary, and compresses much better if it contains that template. Templates that save
enough bytes are then aligned with the span, best first, to report the exact differences in wording.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from panelwatch.llm.batches import map_texts
from panelwatch.llm.license_templates import TEMPLATES, LicenseTemplate

# Keywords that mark a possible notice. Every template must contain at least one.
LICENSE_KEYWORD_PATTERN = r"licen[sc]|copyright|permission|rights\s+reserved|public\s+domain|distribut|released\s+under|terms\s+of"

# A match must save this fraction of the bytes its template saves on itself, and reach this word-level similarity.
MIN_COMPRESSION_SAVING = 0.25
MIN_SIMILARITY = 0.9

_WORD_PATTERN = re.compile(r"\w+")

# From this level up, zstandard parses small inputs optimally. Entropy coding still adds a little noise to the savings.
_COMPRESSION_LEVEL = 13
_NOISE_BYTES = 2

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "bytes_saved": pa.int32(),
            "similarity": pa.float64(),
            "differences": pa.list_(pa.string()),
        }
    )
)


class Alignment(NamedTuple):
    """A template's span in a word sequence, with its matched word count and differences."""

    first: int
    end: int
    matched: int
    missing: list[str]
    differences: list[str]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Add a ``findings`` column with the ordered, non-overlapping notices in each full text, without a shuffle.

    A finding has its ``license``, ``start`` and exclusive ``end`` in code points, the ``bytes_saved`` by its
    template, a ``similarity`` of up to 1, and the ``differences``: ``-words`` missing from the text and
    ``+words`` added to it. Case, whitespace and punctuation are ignored. When notices overlap, the one with
    the best word match score is kept. Null or empty texts have no findings, and no rows are dropped.
    """
    for template in templates:
        if not re.search(cues, template.text, re.IGNORECASE):
            raise ValueError(
                f"no cue would lead to this wording of {template.license}: {template.text!r}"
            )
    scan = partial(_scan_texts, templates=tuple(templates), cues=cues)
    return docs.withColumn(
        "findings",
        map_texts(scan, "text", from_arrow_type(_FINDINGS_TYPE).simpleString()),
    )


class LicenseScanner:
    """Match text against license templates, using one dictionary compressor per template."""

    def __init__(self, templates: Sequence[LicenseTemplate], cues: str):
        self._templates = templates
        self._cues = re.compile(cues, re.IGNORECASE)
        self._words = [
            _WORD_PATTERN.findall(template.text.lower()) for template in templates
        ]
        encoded_templates = [" ".join(words).encode() for words in self._words]
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._primed = [
            _build_dict_compressor(encoded) for encoded in encoded_templates
        ]
        self._least_savings = [
            MIN_COMPRESSION_SAVING
            * (len(self._plain.compress(encoded)) - len(compressor.compress(encoded)))
            - _NOISE_BYTES
            for compressor, encoded in zip(self._primed, encoded_templates)
        ]
        # Maximum distance from any word of a notice to a keyword, allowing for twice the template's spacing.
        self._reach = 2 * max(
            len(part)
            for template in templates
            for part in self._cues.split(template.text)
        )
        self._longest = max(map(len, self._words))

    def findings(self, text: str) -> list[dict]:
        """Return the verified, non-overlapping notices in a text, ordered by position."""
        scored_findings = [
            scored for block in self._blocks(text) for scored in self._confirm(block)
        ]
        covered, findings = bytearray(len(text)), []
        for _, finding in sorted(scored_findings, key=lambda scored: -scored[0]):
            start, end = finding["start"], finding["end"]
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\x01" * (end - start)
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding["start"])

    def rank(self, words: list[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) for each template that meets its minimum saving, best first."""
        block = " ".join(words).encode()
        baseline_size = len(self._plain.compress(block))
        savings = (
            (baseline_size - len(compressor.compress(block)), index)
            for index, compressor in enumerate(self._primed)
        )
        return sorted(
            (pair for pair in savings if pair[0] >= self._least_savings[pair[1]]),
            reverse=True,
        )

    def _blocks(self, text: str) -> Iterator[list[re.Match]]:
        """Yield the words around keywords, splitting long spans into blocks that overlap by more than any template's length."""
        spans = []
        for keyword in self._cues.finditer(text):
            if not spans or spans[-1][1] < keyword.start() - self._reach:
                spans.append([max(keyword.start() - self._reach, 0), None])
            spans[-1][1] = keyword.end() + self._reach
        stride = 2 * self._longest
        for start, end in spans:
            words = list(_WORD_PATTERN.finditer(text, start, end))
            for offset in range(0, max(len(words) - stride, 1), stride):
                yield words[offset : offset + 2 * stride]

    def _confirm(self, block: list[re.Match]) -> Iterator[tuple[int, dict]]:
        """Yield (score, finding) for each verified template match. The score is matched words minus differing words."""
        words = [word[0].lower() for word in block]
        vocabulary = set(words)
        for bytes_saved, index in self.rank(words):
            template, template_words = self._templates[index], self._words[index]
            required = set(_WORD_PATTERN.findall(template.required.lower()))
            max_matched = sum(word in vocabulary for word in template_words)
            if (
                2 * max_matched < MIN_SIMILARITY * (len(template_words) + max_matched)
                or not required <= vocabulary
            ):
                continue
            for alignment in _iter_alignments(template_words, words):
                total_words = len(template_words) + alignment.end - alignment.first
                similarity = 2 * alignment.matched / total_words
                if similarity >= MIN_SIMILARITY and required.isdisjoint(
                    alignment.missing
                ):
                    span = {
                        "start": block[alignment.first].start(),
                        "end": block[alignment.end - 1].end(),
                    }
                    metrics = {
                        "bytes_saved": bytes_saved,
                        "similarity": similarity,
                        "differences": alignment.differences,
                    }
                    yield 3 * alignment.matched - total_words, {
                        "license": template.license,
                        **span,
                        **metrics,
                    }


def _build_dict_compressor(template_bytes: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        template_bytes, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dict_data=dictionary)


def _iter_alignments(
    template_words: list[str], words: list[str]
) -> Iterator[Alignment]:
    """Align the template around its longest match in ``words``, then repeat on both sides of that alignment."""
    matcher = SequenceMatcher(None, template_words, words, autojunk=False)
    margin = 1 + len(template_words) // 4
    pending = [(0, len(words))]
    while pending:
        low, high = pending.pop()
        anchor = matcher.find_longest_match(0, len(template_words), low, high)
        if anchor.size >= min(len(template_words), 3):
            start = anchor.b - anchor.a
            alignment = _align(
                template_words,
                words,
                max(start - margin, low),
                min(start + len(template_words) + margin, high),
            )
            yield alignment
            pending += [(low, alignment.first), (alignment.end, high)]


def _align(
    template_words: list[str], words: list[str], low: int, high: int
) -> Alignment:
    matcher = SequenceMatcher(None, template_words, words[low:high], autojunk=False)
    *matches, _ = matcher.get_matching_blocks()
    start = matches[0].b
    end = matches[-1].b + matches[-1].size
    missing, differences = [], []
    for (
        tag,
        template_start,
        template_end,
        text_start,
        text_end,
    ) in matcher.get_opcodes():
        if tag != "equal":
            deleted = template_words[template_start:template_end]
            inserted = (
                words[low + text_start : low + text_end]
                if start <= text_start < end
                else []
            )
            missing += deleted
            differences += [
                sign + " ".join(part)
                for sign, part in (("-", deleted), ("+", inserted))
                if part
            ]
    return Alignment(
        low + start, low + end, len(template_words) - len(missing), missing, differences
    )


def _scan_texts(
    texts: pa.Array, templates: Sequence[LicenseTemplate], cues: str
) -> pa.Array:
    scanner = LicenseScanner(templates, cues)
    keyword_mask = pc.match_substring_regex(texts, cues, ignore_case=True).to_pylist()
    return pa.array(
        [
            scanner.findings(text.as_py()) if has_keyword else []
            for text, has_keyword in zip(texts, keyword_mask)
        ],
        _FINDINGS_TYPE,
    )
