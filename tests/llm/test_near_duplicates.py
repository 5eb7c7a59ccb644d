from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import md5
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelwatch.llm import near_duplicates, queries
from panelwatch.llm.arrays import mix64, lengths_to_offsets
from panelwatch.llm.components import connected_components
from panelwatch.llm.near_duplicates import drop_duplicates, cluster_near_duplicates
from panelwatch.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    build_weighted_shingles,
)
from tests.llm.corpus import (
    sorted_rows,
    make_corpus,
    prose,
    with_conflicting_columns,
    words,
)

WEIGHTED_SETS = st.dictionaries(st.integers(1, 12), st.integers(1, 9), min_size=1)


def to_shingles(*weighted_sets: dict[int, float]) -> Shingles:
    hashes = mix64(
        np.array(
            [element for weights in weighted_sets for element in weights], np.uint64
        )
    )
    weights = np.array(
        [weight for weights in weighted_sets for weight in weights.values()], np.float32
    )
    return Shingles(
        hashes, weights, lengths_to_offsets([len(weights) for weights in weighted_sets])
    )


def similarity(a: dict, b: dict) -> float:
    return sum(
        1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b)
        for i in a.keys() & b.keys()
    )


def brute_force_clusters(texts: dict[int, str]) -> list[tuple[int, int]]:
    shingles = build_weighted_shingles(pa.array(list(texts.values())), 5)
    cluster_ids = np.array(list(texts))
    for i, j in combinations(range(len(texts)), 2):
        if probability_jaccard(shingles.row(i), shingles.row(j)) >= 0.8 - 1e-9:
            min_id, max_id = sorted(cluster_ids[[i, j]])
            cluster_ids[cluster_ids == max_id] = min_id
    return sorted(zip(texts, cluster_ids.tolist()))


def replace_random_words(
    tokens: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        f"x{rng.getrandbits(40)}" if pos in edit_positions else word
        for pos, word in enumerate(tokens)
    ]


@given(WEIGHTED_SETS, WEIGHTED_SETS)
def test_probability_jaccard_matches_definition_and_respects_upper_bound(a, b):
    shingles = to_shingles(a, b)
    assert probability_jaccard(shingles.row(0), shingles.row(1)) == pytest.approx(
        similarity(a, b)
    )
    assert similarity_upper_bounds(shingles)[0, 1] >= similarity(a, b) - 1e-5


@given(st.lists(st.text("abÉé ,", max_size=50), min_size=2, max_size=2))
def test_shingles_are_log_weighted_word_ngrams(texts):
    def compute_bigram_weights(text: str) -> dict:
        tokens = re.findall(r"\w+", text.lower())
        bigram_counts = Counter(
            tuple(tokens[start : start + 2])
            for start in range(max(len(tokens) - 1, bool(tokens)))
        )
        return {bigram: 1 + math.log(count) for bigram, count in bigram_counts.items()}

    shingles = build_weighted_shingles(pa.array(texts), 2)
    assert probability_jaccard(shingles.row(0), shingles.row(1)) == pytest.approx(
        similarity(*map(compute_bigram_weights, texts))
    )


@pytest.mark.parametrize("size", [3, 40, 900])
def test_signature_match_rate_estimates_similarity(size):
    rng = random.Random(size)
    a, b = (
        {element: rng.randint(1, 20) for element in range(start, start + size)}
        for start in (1, 1 + size // 3)
    )
    signature_a, signature_b = compute_signatures(to_shingles(a, b), 4096)
    assert (signature_a == signature_b).mean() == pytest.approx(
        similarity(a, b), abs=0.03
    )
    assert (
        compute_signatures(to_shingles({}, {7: 1}, a), 4096)[2] == signature_a
    ).all()


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 164), 64)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(10, 60)),
        (5, 5),
        (1, 2),
        (2, 1),
    ]
    expected = [
        (2, 1),
        *((node, 10) for node in [*range(11, 60), 99]),
        *((node, 100) for node in range(101, 164)),
    ]
    assert (
        sorted(
            connected_components(
                spark.createDataFrame(edges, "one bigint, other bigint")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("block_texts", [8, near_duplicates.BLOCK_TEXTS])
def test_clusters_match_brute_force(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = random.Random(1)
    base = words(1, 200)
    boilerplate = words(2, 150)
    chain = [words(3, 200)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 3, rng))
    near_threshold = [
        replace_random_words(base, rng.randint(1, 6), rng) for _ in range(80)
    ]
    # Near-duplicate pairs in LSH buckets whose centre is not similar to either text.
    similar_pairs = [
        text
        for _ in range(15)
        for text in [replace_random_words(base, 7, rng)]
        for text in (text, replace_random_words(text, 3, rng))
    ]
    templated = [
        boilerplate + words(100 + seed, rng.randint(12, 90)) for seed in range(60)
    ]
    texts = [
        " ".join(text)
        for text in [*chain, *near_threshold, *similar_pairs, *templated, *chain[:3]]
    ]
    rng.shuffle(texts)
    assert sorted(
        cluster_near_duplicates(make_corpus(spark, texts)).collect()
    ) == brute_force_clusters(dict(enumerate(texts)))


def test_template_variants_outside_cluster_skip_pairwise_comparison(spark, monkeypatch):
    original_links_in_tiles = near_duplicates._links_in_tiles
    tile_row_counts = []

    def spy_links_in_tiles(tiles, threshold):
        tile_row_counts.append(tiles.count())
        return original_links_in_tiles(tiles, threshold)

    monkeypatch.setattr(near_duplicates, "_links_in_tiles", spy_links_in_tiles)
    rng, template = random.Random(1), words(1, 200)
    cluster = [template, *(replace_random_words(template, 1, rng) for _ in range(60))]
    variants = [
        [f"x{i}" if pos % 33 == 10 else word for pos, word in enumerate(template)]
        for i in range(90)
    ]
    texts = [" ".join(text) for text in [*cluster, *variants]]
    assert sorted(
        cluster_near_duplicates(make_corpus(spark, texts)).collect()
    ) == brute_force_clusters(dict(enumerate(texts)))
    assert tile_row_counts == [0]


def test_md5_collisions_are_not_treated_as_duplicates(spark):
    # A published MD5 collision: two different texts with the same digest.
    colliding_texts = [
        f"TEXTCOLLBYfGiJUETHQ4h{letter}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
        for letter in "AE"
    ]
    assert len({md5(text.encode()).digest() for text in colliding_texts}) == 1
    assert sorted_rows(drop_duplicates(make_corpus(spark, colliding_texts))) == list(
        enumerate(colliding_texts)
    )


def test_deduplication_handles_edge_case_rows(spark):
    long_text, text = prose(1, 200_000), prose(2, 60)
    canonical_rows = [
        (0, None),
        (1, None),
        (2, ""),
        (4, "?!"),
        (5, "Two words"),
        (7, long_text),
        (9, text),
        (9, prose(3, 60)),
    ]
    canonical_rows.append((None, prose(4, 60)))
    duplicates = {
        (3, ""): 2,
        (6, "two, WORDS!"): 5,
        (8, long_text + " more"): 7,
        (9, text): 9,
        (None, text + " more"): 9,
    }
    docs = with_conflicting_columns(make_corpus(spark, [*canonical_rows, *duplicates]))
    expected = [
        *((doc_id, doc_id) for doc_id, _ in canonical_rows),
        *((row[0], canonical_id) for row, canonical_id in duplicates.items()),
    ]
    assert sorted_rows(cluster_near_duplicates(docs)) == sorted(expected, key=repr)
    assert sorted_rows(drop_duplicates(docs)) == sorted_rows(
        with_conflicting_columns(make_corpus(spark, canonical_rows))
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_documents(spark, sample_dir).select("doc_id", "text").collect()
    )
    assert sorted(
        queries.near_duplicate_classes(spark, sample_dir).collect()
    ) == brute_force_clusters(texts)
