"""Detect and remove training documents that overlap with a benchmark, using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelwatch.functions.sql import aliased_columns
from panelwatch.llm.phrase_index import DOC_KEY, PhraseIndex, tokenize_words
from panelwatch.llm.tables import ScratchDirectory, broadcast_if_small
from panelwatch.operators.joins import lookup_join
from panelwatch.session import checkpoint

WINDOW_WORDS = 10


def build_benchmark_ngrams(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Split each item into n-grams of ``window`` words, using its ``item_id`` as the ``phrase_id``.

    An item shorter than ``window`` produces a single n-gram.
    """
    ngrams = f"transform(sequence(1, greatest(size(words) - {window - 1}, 1)), first -> slice(words, first, {window}))"
    items = benchmark.selectExpr(
        "item_id AS phrase_id", f"{tokenize_words('text')} AS words"
    )
    return items.selectExpr("phrase_id", f"explode({ngrams}) AS words")


def contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Compute the benchmark overlap for each input row, including duplicate rows.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by benchmark n-grams) and the
    sorted, distinct ``item_ids`` that matched. Other columns are dropped.

    A null text has no words, and an item without words matches nothing. An item with a null id counts
    towards ``n_hit`` but is omitted from ``item_ids``. A match may contain up to ``slop`` inserted words.
    """
    with ScratchDirectory(docs.sparkSession, "phrase-index") as scratch_dir:
        index = PhraseIndex.build(docs, scratch_dir.new_path())
        hits = (
            index.search(build_benchmark_ngrams(benchmark, window), slop)
            .selectExpr(
                "doc_id",
                "doc_key",
                "phrase_id",
                "explode(sequence(start, end - 1)) AS position",
            )
            .groupBy("doc_id", "doc_key")
            .agg(
                *aliased_columns(
                    n_hit="size(collect_set(position))",
                    item_ids="sort_array(collect_set(phrase_id))",
                )
            )
        )
        doc_lengths = checkpoint(index.lengths())
    docs_with_lengths = lookup_join(
        docs.selectExpr("doc_id", f"{DOC_KEY} AS doc_key"), doc_lengths, ["doc_key"]
    )
    return lookup_join(docs_with_lengths, hits, ["doc_id", "doc_key"]).selectExpr(
        "doc_id",
        "coalesce(n_words, 0) AS n_words",
        "bigint(coalesce(n_hit, 0)) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows with any benchmark overlap (see :func:`contamination`), leaving the rest unchanged."""
    with ScratchDirectory(docs.sparkSession, "phrase-index") as scratch_dir:
        matches = PhraseIndex.build(docs, scratch_dir.new_path()).search(
            build_benchmark_ngrams(benchmark, window), slop
        )
    contaminated_keys = broadcast_if_small(
        checkpoint(matches.select("doc_id", "doc_key").distinct())
    )
    keyed_docs = docs.selectExpr("struct(*) AS row", "doc_id", f"{DOC_KEY} AS doc_key")
    return lookup_join(
        keyed_docs, contaminated_keys, ["doc_id", "doc_key"], "left_anti"
    ).select(col("row.*"))
