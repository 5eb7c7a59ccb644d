"""All credentials in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from panelwatch.llm import queries
from panelwatch.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_corpus,
    prose,
    with_conflicting_columns,
)

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
HEX_SECRET = "9f3a61c0d27be845a1f06c39"
HIGH_ENTROPY_SECRET = "qZ7xK2mP9vL4tR8wN1bY6cH3"
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "abc",
        "x.y",
    ),
    *("AKIA", "QWERTY12", HEX_SECRET[:11], HEX_SECRET, "é", "\U0001f600"),
]


def find_known_secret_spans(text: str, group: int = 2) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *match.span(group))
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_entropy_findings(spark, texts: list[str], **options) -> list[list[str]]:
    rows = sorted(find_secrets(make_corpus(spark, texts), **options).collect())
    return [
        [
            row.text[span.start : span.end]
            for span in row.secrets
            if span.kind == "entropy"
        ]
        for row in rows
    ]


def test_known_pattern_spans_match_reference_scan(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(1500)] + [
        "token=token: abcdefgh"
    ]
    for row in find_secrets(make_corpus(spark, texts)).collect():
        assert [
            tuple(span) for span in row.secrets if span.kind != "entropy"
        ] == find_known_secret_spans(row.text)


def test_whole_match_spans_match_reference_scan(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(500)]
    for row in find_secrets(make_corpus(spark, texts), whole_matches=True).collect():
        assert [
            tuple(span) for span in row.secrets if span.kind != "entropy"
        ] == find_known_secret_spans(row.text, group=0)


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def entropy(substring: str) -> float:
        return -sum(
            count / len(substring) * math.log2(count / len(substring))
            for count in Counter(substring).values()
        )

    rng, window = random.Random(2), characters.window
    texts = [
        "".join(rng.choices(characters.alphabet[-1 - i :], k=window + i % 30))
        for i in range(70)
    ]
    for text, max_entropy in (
        make_corpus(spark, texts)
        .selectExpr("text", max_window_entropy("text", characters))
        .collect()
    ):
        expected = max(
            entropy(text[start : start + window])
            for start in range(len(text) - window + 1)
        )
        assert max_entropy == pytest.approx(expected, abs=1e-8)


def test_detects_random_keys_in_each_character_class(spark):
    rng = random.Random(3)
    alphabets = [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(100)
    ]
    findings_per_doc = collect_entropy_findings(
        spark, [f"é see ({key}) here" for key in keys]
    )
    assert sum(key in findings for key, findings in zip(keys, findings_per_doc)) >= 297


def test_sliding_window_detects_key_in_low_entropy_string(spark):
    padded = "0" * 300 + HIGH_ENTROPY_SECRET + "a" * 300
    assert collect_entropy_findings(spark, [padded, "0" * 300 + "a1" * 300]) == [
        [padded],
        [],
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    false_positives = [
        "Xylophonequartzbigfjumdwv",
        "getQuickBrownFoxJumpsOverLazyDog",
        "usr/share/quick_brown-fox/2024/JUMPS",
        "3f2b8c1e-7a4d-4e96-b05c-d81a6f2e9c47",
        f"sha384-{HIGH_ENTROPY_SECRET}",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
    ]
    assert collect_entropy_findings(spark, false_positives) == [[]] * len(
        false_positives
    )
    assert all(collect_entropy_findings(spark, false_positives, allow_list=()))
    assert sorted_rows(
        find_secrets(make_corpus(spark, [HEX_SECRET]), allow_list=["."]).selectExpr(
            "inline(secrets)"
        )
    ) == [("hex", 0, 24)]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected_by_text = {
        f'\U0001f600 token = "{HEX_SECRET}"\ufeff é': '\U0001f600 token = "[SECRET]"\ufeff é',
        f"\ufeff{HEX_SECRET}\ufeff{HIGH_ENTROPY_SECRET}": "\ufeff[SECRET]\ufeff[SECRET]",
        f"secret:x.{HEX_SECRET}.y.{HEX_SECRET}.z end": "secret:[SECRET] end",
    }
    assert [
        row.text
        for row in sorted(
            redact_secrets(make_corpus(spark, list(expected_by_text))).collect()
        )
    ] == list(expected_by_text.values())


def test_detects_and_redacts_many_secrets_in_long_text(spark):
    line = prose(1, 12)
    docs = make_corpus(spark, [f"{line} passwd={HEX_SECRET[:8]}\n" * 30_000])
    assert [
        tuple(span) for span in find_secrets(docs).first().secrets
    ] == find_known_secret_spans(docs.first().text)
    assert redact_secrets(docs).first().text == f"{line} passwd=[SECRET]\n" * 30_000


def test_detects_secret_at_end_of_long_candidate(spark):
    blob = "Zz9+" * 50_000 + HIGH_ENTROPY_SECRET
    assert collect_entropy_findings(spark, [blob]) == [[blob]]


def test_secret_scan_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_corpus(spark, [*EDGE_CASE_TEXTS, (None, "same"), (None, "same")])
    )
    assert [
        row.secrets
        for row in find_secrets(docs.selectExpr("*", "1 AS secrets")).collect()
    ] == [[]] * docs.count()
    assert sorted_rows(redact_secrets(docs)) == sorted_rows(docs)
    assert find_secrets(make_corpus(spark, [])).count() == 0


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        ("\U0001f600 PassWord = 'abcdef' ok", (1, 0, 0), "assign:2:20", ""),
        ("password=abcde", (0, 0, 0), "", ""),
        (f"token:AKIA{'B' * 16}", (1, 1, 0), "assign:0:26,access:6:26", ""),
        (
            f"{'0' * 23}apikey={'f' * 24}",
            (1, 0, 2),
            "hex:0:24,assign:23:54,hex:30:54",
            "",
        ),
        (f"secret={HIGH_ENTROPY_SECRET}", (1, 0, 0), "assign:0:31", ",entropy:7:31"),
        (None, (0, 0, 0), "", ""),
    ]
    make_corpus(spark, [case[0] for case in cases]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted_rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            doc_id,
            *counts,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            pattern_spans + entropy_spans,
        )
        for doc_id, (_, counts, pattern_spans, entropy_spans) in enumerate(cases)
    ]


def test_sample_digests_match_reference_scan(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    texts = dict(
        queries.read_documents(spark, input_dir).select("doc_id", "text").collect()
    )
    rows = queries.secret_spans(spark, input_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_known_secret_spans(texts[row.doc_id], group=0)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
