from __future__ import annotations

import random

import pytest

from panelwatch.llm import queries
from panelwatch.llm.labels import IS_HELD_OUT
from panelwatch.llm.quality import fit_quality, apply_site_priors, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sorted_rows,
    make_corpus,
    prose,
    with_conflicting_columns,
)

EVIDENCE_SCHEMA = "name string, host string, path string, evidence double"


def make_site_rows(host: str, path: str, num_good: int, num_poor: int) -> list[tuple]:
    return [("", host, path, 8.0)] * num_good + [("", host, path, -8.0)] * num_poor


def make_junk_text(seed: int) -> str:
    """Generate synthetic low-quality text."""
    return "!! ".join(prose(seed, 9).upper())


def collect_pooled_by_name(spark, rows: list[tuple]) -> dict:
    return {
        row.name: row
        for row in apply_site_priors(
            spark.createDataFrame(rows, EVIDENCE_SCHEMA)
        ).collect()
    }


def test_site_priors_resolve_ambiguous_documents_and_shrink_for_sparse_sites(spark):
    rows = (
        make_site_rows("good", "a", 100, 2)
        + make_site_rows("poor", "a", 2, 100)
        + make_site_rows("sparse", "a", 0, 1)
    )
    rows += make_site_rows("mixed", "articles", 60, 1) + make_site_rows(
        "mixed", "tags", 1, 60
    )
    host_paths = [
        ("good", "b"),
        ("poor", "b"),
        ("sparse", "b"),
        ("new", "a"),
        ("mixed", "articles"),
        ("mixed", "tags"),
    ]
    rows += [(f"{host}/{path}", host, path, 0.0) for host, path in host_paths]
    rows_by_name = collect_pooled_by_name(
        spark, [*rows, ("clear", "poor", "a", 9.0), ("homeless", None, None, None)]
    )
    scores = {name: row.score for name, row in rows_by_name.items()}

    assert (
        scores["poor/b"]
        < 0.1
        < scores["sparse/b"]
        < scores["new/a"]
        < 0.9
        < scores["good/b"]
    )
    assert scores["new/a"] == pytest.approx(0.5, abs=0.02) and scores[
        "homeless"
    ] == pytest.approx(scores["new/a"])
    assert scores["mixed/tags"] < 0.1 and scores["mixed/articles"] > 0.9
    assert rows_by_name["clear"].keep and not rows_by_name["poor/b"].keep


def test_estimated_shrinkage_matches_true_beta_prior(spark):
    rng, rows = random.Random(1), []
    for host in range(400):
        num_good = rng.binomialvariate(30, rng.betavariate(7, 3))
        rows += make_site_rows(f"host{host}", "a", num_good, 30 - num_good)
    probe = collect_pooled_by_name(
        spark,
        [*rows, *make_site_rows("probed", "a", 0, 10), ("probe", "probed", "b", 0.0)],
    )["probe"]
    assert probe.host_prior == pytest.approx(7 / (7 + 3 + 10), abs=0.04)


def test_hosts_with_equal_quality_share_global_prior(spark):
    rows = [
        row for host in range(20) for row in make_site_rows(f"host{host}", "a", 16, 4)
    ]
    pooled = apply_site_priors(spark.createDataFrame(rows, EVIDENCE_SCHEMA))
    priors = pooled.selectExpr("min(path_prior)", "max(path_prior)").first()
    assert tuple(priors) == pytest.approx((0.8, 0.8), abs=0.005)


def test_scoring_handles_edge_case_rows_and_urls(spark):
    train_docs = make_corpus(
        spark,
        [prose(seed, 50) if seed % 2 else make_junk_text(seed) for seed in range(60)],
    )
    model = fit_quality(
        train_docs, train_docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    )
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (20, prose(1, 300_000)),
            *[(None, prose(2, 50))] * 2,
            (21, "A!! " * 40),
        ],
    )
    url_expr = "CASE doc_id WHEN 0 THEN NULL WHEN 1 THEN 'no url' ELSE 'https://WWW.Example.org/blog/1?x=/y/' END AS url"
    rows = score_quality(
        with_conflicting_columns(docs).selectExpr("*", url_expr), model
    ).collect()
    assert len(rows) == docs.count() and all(0 < row.score < 1 for row in rows)
    assert {(row.host, row.path) for row in rows} == {
        (None, None),
        ("www.example.org", "blog"),
    }
    assert [row.keep for row in rows if row.doc_id is None] == [True, True]
    assert not any(row.keep for row in rows if row.doc_id in (0, 1, 2, 3, 21))


def test_fit_and_score_handle_empty_input(spark):
    empty_docs = make_corpus(spark, [])
    model = fit_quality(empty_docs, empty_docs.selectExpr("doc_id", "1 AS quality"))
    assert score_quality(empty_docs, model, "'host'", "'path'").count() == 0
    scored = score_quality(make_corpus(spark, ["a text"]), model, "'host'", "'path'")
    assert sorted_rows(scored.select("score", "keep")) == [(0.5, True)]


def test_held_out_sample_documents_are_classified_accurately(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    held_out = spark.read.parquet(f"{input_dir}/labels.parquet").where(IS_HELD_OUT)
    predictions = (
        queries.quality_scores(spark, input_dir)
        .join(held_out, "doc_id")
        .selectExpr("quality", "int(keep) AS keep")
    )
    keep_rate_by_label = dict(predictions.groupBy("quality").avg("keep").collect())
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05
