"""Queries that run each corpus operator with production settings on the full tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.functions.sql import literal
from panelwatch.llm import pieces
from panelwatch.llm.decontamination import contamination
from panelwatch.llm.labels import IS_HELD_OUT
from panelwatch.llm.licenses import scan_licenses
from panelwatch.llm.near_duplicates import cluster_near_duplicates
from panelwatch.llm.packing import SequenceFormat, write_packed
from panelwatch.llm.quality import fit_quality, score_quality
from panelwatch.llm.secret_scan import ENTROPY_KIND, KNOWN_PATTERNS, find_secrets
from panelwatch.llm.sharding import DOCUMENT_SIZE, assign_shards
from panelwatch.llm.tables import read_corpus_table
from panelwatch.llm.toxicity import fit_toxicity, score_toxicity
from panelwatch.llm.winnowing import fingerprint
from panelwatch.session import new_work_dir

NUM_SHARDS = 24


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table."""
    return read_corpus_table(spark, input_dir, "documents")


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the training labels, excluding the third held out for evaluation."""
    return read_corpus_table(spark, input_dir, "labels").where(f"NOT {IS_HELD_OUT}")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, and whether its label was held out from training."""
    docs = read_documents(spark, input_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, input_dir))
    )
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", "predicted"
    )


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack the corpus into training sequences of 2,048 tokens, write them to shared storage and read them back."""
    model = pieces.load_piece_model()
    tokenized = read_documents(spark, input_dir).withColumn("ids", pieces.encode(model))
    return write_packed(
        tokenized,
        SequenceFormat(model.size, model.end_id),
        new_work_dir(spark, "packed-sequences"),
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's licenses, whether any notice differs from the standard text, and the matched notices."""
    return scan_licenses(read_documents(spark, input_dir)).selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(findings.license)), ',') AS licenses",
        "exists(findings, found -> size(found.differences) > 0) AS reworded",
        "findings",
    )


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using 24 contiguous id ranges of roughly equal byte size."""
    doc_sizes = read_documents(spark, input_dir).selectExpr(
        "doc_id", f"{DOCUMENT_SIZE} AS size", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(doc_sizes, NUM_SHARDS, size="size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score document quality. Documents have no URL, so ``source`` is used as the host and ``lang`` as the path."""
    docs = read_documents(spark, input_dir)
    scored = score_quality(
        docs,
        fit_quality(docs, read_training_labels(spark, input_dir)),
        host="source",
        path="lang",
    )
    return scored.select(
        "doc_id", "score", "keep", "evidence", "host_prior", "path_prior"
    )


def benchmark_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    overlap = contamination(
        read_documents(spark, input_dir),
        read_corpus_table(spark, input_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its smallest document id."""
    return cluster_near_duplicates(read_documents(spark, input_dir))


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return per-document counts and a digest of full matches of known secret patterns, plus all detected spans."""

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(secrets, span -> span.kind = {literal(pattern.kind)}))) AS n_{pattern.kind}"
        for pattern in KNOWN_PATTERNS
    ]
    known_spans = format_spans(
        f"filter(secrets, span -> span.kind != {literal(ENTROPY_KIND)})"
    )
    return find_secrets(
        read_documents(spark, input_dir), whole_matches=True
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({known_spans}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def piece_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and digests of its token ids and decoded text."""
    tokenized = read_documents(spark, input_dir).select(
        "doc_id", pieces.round_trip(pieces.load_piece_model()).alias("coded")
    )
    return tokenized.select("doc_id", "coded.*").selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return (
        read_documents(spark, input_dir)
        .select("doc_id", fingerprint().alias("prints"))
        .select("doc_id", "prints.*")
    )
