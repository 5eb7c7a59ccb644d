"""Detect and redact secrets using regex patterns and sliding-window entropy, in pure Spark SQL.

Each scan is a single expression over the text, so it needs no shuffle or temporary columns that could collide.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelwatch.functions.sql import let_expr, typed_literal, literal, named_struct

ENTROPY_KIND = "entropy"
PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. ``group`` captures the secret and must end where the match ends."""

    kind: str
    regex: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet for entropy detection. A run is flagged if any window reaches ``min_bits`` per character."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def runs(self) -> SecretPattern:
        """The pattern matching candidates: maximal runs of the alphabet at least one window long."""
        return SecretPattern(
            ENTROPY_KIND,
            f"[{_to_regex_ranges(self.alphabet)}]{{{self.window},}}",
            self.window,
        )


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        group=2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 24),
)

# Hexadecimal, base32 and base64 (including URL-safe). About 98% of random windows reach each threshold.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=16, min_bits=2.7),
    CharacterClass(string.ascii_uppercase + "234567", window=16, min_bits=3.1),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.7
    ),
)

# Common false positives. Candidates matching any of these skip the entropy check.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]+|[A-Z]+|[0-9+/_-]+)$",  # a single word or number
    r"^(?:[A-Z]?[a-z]{2,}+|[0-9]{1,8}(?![^/_-])|[A-Z]++(?![^/_-])|[/_-]){1,64}+$",  # an identifier or a path
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # a UUID
    r"^sha(?:1|256|384|512)-",  # an integrity checksum
    r"(?i)example|placeholder|changeme|abcdefgh|01234567|12345678",  # a sample value
)


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end``, as zero-based code point offsets.

    Findings are sorted by start, then by pattern order, with entropy findings last. Findings from the
    same pattern never overlap; others may. The allow list applies to entropy findings only. A null
    or empty text has no findings, and every row is kept.

    A finding spans only the secret, or the full regex match if ``whole_matches`` is set, such as an
    assignment including its key. A pattern's ``min_length`` applies to the secret either way.
    """
    return docs.withColumn(
        "secrets",
        expr(_secrets_expr(patterns, char_classes, allow_list, whole_matches)),
    )


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace :func:`find_secrets` findings with a placeholder, merging overlaps. Null text stays null."""

    # UTF-32 is fixed-width, so the cost of a slice depends on its length rather than its offset.
    # Prepend a byte order mark so the decoder does not strip a U+FEFF at the start of a slice.
    def slice_expr(start: str, end: str) -> str:
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    prev_end = "if(i = 0, 0, reach[i - 1])"
    segments = f"""transform(found, (span, i) ->
        if(span.start < {prev_end}, '', concat({slice_expr(prev_end, "span.start")}, {literal(placeholder)})))"""
    rebuilt_text = let_expr(
        f"concat(array_join({segments}, ''), {slice_expr('element_at(reach, -1)', 'length(text)')})",
        wide="encode(make_valid_utf8(text), 'UTF-32')",
        reach=_prefix_scan("found.end", "greatest({}, {})"),
    )
    redacted_text = let_expr(
        f"if(size(found) = 0, text, {rebuilt_text})",
        found=_secrets_expr(patterns, char_classes, allow_list),
    )
    return docs.withColumn("text", expr(redacted_text))


def max_window_entropy(candidate: str, char_class: CharacterClass) -> str:
    """Build SQL for the maximum Shannon entropy, in bits per character, over a candidate's full windows.

    With counts c, a window of n characters has entropy log2(n) - sum(c log2 c) / n. Each slide changes
    two counts, so the sum is updated from a lookup table, in fixed point to avoid floating-point drift.
    """
    window, scale = char_class.window, 10**9
    entropy_terms = [
        round(count * math.log2(count or 1) * scale) for count in range(window + 1)
    ]
    deltas = typed_literal(
        [upper - lower for lower, upper in pairwise(entropy_terms)], "array<bigint>"
    )
    codes = f"transform(split({candidate}, ''), letter -> instr({literal(char_class.alphabet)}, letter) - 1)"
    window_update = named_struct(
        enters="code",
        leaves=f"if(i < {window}, -1, codes[i - {window}])",
        fills=f"i >= {window - 1}",
    )
    initial_state = named_struct(
        counts=f"array_repeat(0, {len(char_class.alphabet)})",
        mass="0L",
        lowest=f"{entropy_terms[-1]}L",
    )
    term_sum = f"""state.mass + if(move.enters = move.leaves, 0,
        {deltas}[state.counts[move.enters]] - if(move.leaves < 0, 0, {deltas}[state.counts[move.leaves] - 1]))"""
    next_state = named_struct(
        counts="transform(state.counts, (n, code) -> n + int(code = move.enters) - int(code = move.leaves))",
        mass=term_sum,
        lowest=f"if(move.fills, least(state.lowest, {term_sum}), state.lowest)",
    )
    min_sum = f"aggregate(transform(codes, (code, i) -> {window_update}), {initial_state}, (state, move) -> {next_state}).lowest"
    return let_expr(f"log2({window}) - {min_sum} / {window * scale}D", codes=codes)


def _secrets_expr(
    patterns: Sequence[SecretPattern],
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    whole_matches: bool = False,
) -> str:
    is_allowed = " OR ".join(
        ["false", *(f"hit.secret RLIKE {literal(regex)}" for regex in allow_list)]
    )
    span_exprs = [
        _match_spans(pattern, rank, "true", whole_matches)
        for rank, pattern in enumerate(patterns)
    ]
    for char_class in char_classes:
        is_high_entropy = (
            f"{max_window_entropy('hit.secret', char_class)} >= {char_class.min_bits}"
        )
        span_exprs.append(
            _match_spans(
                char_class.runs,
                len(patterns),
                f"if({is_allowed}, false, {is_high_entropy})",
            )
        )
    distinct_spans = "filter(sorted, (span, i) -> i = 0 OR span != sorted[i - 1])"
    finding = named_struct(kind="span.kind", start="span.start", end="span.end")
    return let_expr(
        f"transform({distinct_spans}, span -> {finding})",
        sorted=f"sort_array(concat({', '.join(span_exprs)}))",
    )


def _match_spans(
    pattern: SecretPattern, rank: int, condition: str, whole_matches: bool = False
) -> str:
    """Build SQL for the spans of a pattern's secrets. End offsets are the cumulative lengths of matches and gaps."""
    regex = literal(pattern.regex)
    secret = (
        f"regexp_extract(match, {regex}, {pattern.group})" if pattern.group else "match"
    )
    hit = named_struct(match="match", secret=secret, end="ends[i]")
    hits = f"""filter(transform(matches, (match, i) -> {hit}),
        hit -> length(hit.secret) >= {pattern.min_length} AND {condition})"""
    span_text = "hit.match" if whole_matches else "hit.secret"
    span = named_struct(
        start=f"hit.end - length({span_text})",
        rank=str(rank),
        end="hit.end",
        kind=literal(pattern.kind),
    )
    spans = let_expr(
        f"transform({hits}, hit -> {span})",
        gaps=f"split(text, {regex})",
        ends=_prefix_scan(
            "transform(matches, (match, i) -> length(gaps[i]) + length(match))",
            "{} + {}",
        ),
    )
    matches = f"regexp_extract_all(coalesce(text, ''), {regex}, 0)"
    return let_expr(f"if(size(matches) = 0, array(), {spans})", matches=matches)


def _prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty array, in log2(n) passes with a doubling stride."""
    combined = combine_template.format("total", "totals[i - shiftleft(1, pass)]")
    scan_pass = f"transform(totals, (total, i) -> if(i < shiftleft(1, pass), total, {combined}))"
    return let_expr(
        f"aggregate(sequence(0, int(log2(size(terms)))), terms, (totals, pass) -> {scan_pass})",
        terms=array_expr,
    )


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to ranges for a regex character class."""
    code_points = set(map(ord, alphabet))
    starts, ends = (
        sorted(point for point in code_points if point + step not in code_points)
        for step in (-1, 1)
    )
    return "".join(
        rf"\x{{{start:x}}}-\x{{{end:x}}}" for start, end in zip(starts, ends)
    )
