"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, secret redaction, tokenization.

Each stage takes the Spark session, the previous stage's output, and the input directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Rows with null or empty text pass through all
stages (empty texts count as duplicates of each other), as do any extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from panelwatch.llm import pieces
from panelwatch.llm.decontamination import drop_contaminated
from panelwatch.llm.near_duplicates import drop_duplicates
from panelwatch.llm.queries import read_documents, read_training_labels
from panelwatch.llm.secret_scan import redact_secrets
from panelwatch.llm.tables import read_corpus_table, materialize_parquet
from panelwatch.llm.toxicity import drop_toxic, fit_toxicity
from panelwatch.session import build_session, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled input documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_documents(spark, input_dir), read_training_labels(spark, input_dir)
        ),
    )


def remove_copies(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, input_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, if present, for non-null texts."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Replace ``text`` with its SentencePiece ``ids`` and the token count ``n_tokens``."""
    encoded_df = docs.withColumn("ids", pieces.encode(pieces.load_piece_model()))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long")).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", hide_secrets),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``input_dir`` and return the final stage's output.

    Each stage's output is written to a new subdirectory of ``output_dir`` and read back. By default,
    output goes under the shared work directory.
    """
    base_dir = output_dir or new_work_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, input_dir)
    for name, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, input_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
