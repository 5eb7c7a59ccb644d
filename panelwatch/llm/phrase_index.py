"""A positional inverted index with phrase and proximity search, implemented entirely in Spark SQL.

The index is partitioned by document, as in a search engine: each input partition becomes a file of
posting lists. Building it requires no shuffle, and postings for very frequent terms are spread across all files.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelwatch.functions.sql import literal, aliased_columns, named_struct
from panelwatch.llm.tables import broadcast_if_small, materialize_parquet
from panelwatch.session import checkpoint

# Surrogate key that handles null or duplicate ids. Rows with the same id and text count as one document.
DOC_KEY = "xxhash64(doc_id, text)"

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_PASSAGE_WORDS = 128


def tokenize_words(text_expr: str) -> str:
    """Build SQL that extracts words (runs of ASCII letters, digits and non-ASCII characters), lowercasing only A-Z."""
    return f"transform({_extract_raw_words(text_expr)}, word -> {_ascii_lower('word')})"


@dataclass(frozen=True)
class PhraseIndex:
    """A corpus and its postings: one row of ``term``, ``doc_key`` and zero-based ``position`` per word."""

    docs: DataFrame
    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Index every word of every text and write the postings to a new directory. Null texts produce no postings."""
        postings = (
            docs.selectExpr(f"{DOC_KEY} AS doc_key", "text")
            .selectExpr(
                "doc_key",
                f"posexplode({_extract_raw_words('text')}) AS (position, word)",
            )
            .selectExpr(f"{_ascii_lower('word')} AS term", "doc_key", "position")
            # Sorting by hash groups each term's postings like sorting by term, but allows a radix sort.
            .sortWithinPartitions(F.hash("term"))
        )
        return cls(docs, materialize_parquet(postings, path))

    @classmethod
    def open(cls, docs: DataFrame, path: str) -> PhraseIndex:
        """Load an index previously built from these documents."""
        return cls(docs, docs.sparkSession.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``doc_key`` and ``n_words`` for each document with at least one word."""
        return self.postings.groupBy("doc_key").agg(
            *aliased_columns(n_words="max(position) + 1L")
        )

    def search(self, phrases: DataFrame, slop: int = 0, n_lists: int = 2) -> DataFrame:
        """Return ``doc_id``, ``doc_key``, ``start`` and ``end`` for every match of the ``words`` of each ``phrase_id``.

        The words must appear in order, with at most ``slop`` intervening words in total; 0 requires an
        exact match. Positions are zero-based word offsets, and ``end`` is the earliest possible exclusive end.
        The posting lists of a phrase's ``n_lists`` rarest words are intersected, and the remaining candidates
        are verified against the text, so ``n_lists`` affects only performance. An empty phrase matches
        nothing, and duplicate phrases and rows match once.
        """
        if slop < 0 or n_lists < 1:
            raise ValueError(
                "slop must not be negative, and at least one list must be read"
            )
        phrases = checkpoint(
            phrases.where("size(words) > 0")
            .selectExpr("xxhash64(words) AS phrase", "words", "phrase_id")
            .distinct()
        )
        candidates = checkpoint(
            self._intersect(self._rarest_terms(phrases, n_lists), slop, n_lists)
        )
        max_phrase_words = phrases.selectExpr("coalesce(max(size(words)), 0)").first()[
            0
        ]
        span_expr = (
            f"slice(passage, start % {_PASSAGE_WORDS} + 1, size(words) + {slop})"
        )
        next_state = named_struct(
            found="state.found + int(word <=> words[state.found])",
            used="state.used + 1",
        )
        match_expr = f"""aggregate(stretch, {named_struct(found="0", used="0")},
            (state, word) -> if(state.found = size(words), state, {next_state}))"""
        return (
            candidates.selectExpr("*", f"int(start DIV {_PASSAGE_WORDS}) AS block")
            .join(
                self._passages(candidates, max_phrase_words + slop),
                ["doc_key", "block"],
            )
            .join(broadcast_if_small(phrases), "phrase")
            .selectExpr(
                "phrase_id",
                "doc_id",
                "doc_key",
                "start",
                "words",
                f"{span_expr} AS stretch",
            )
            .selectExpr("*", f"{match_expr} AS reading")
            .where("get(stretch, 0) = words[0] AND reading.found = size(words)")
            .selectExpr(
                "phrase_id", "doc_id", "doc_key", "start", "start + reading.used AS end"
            )
        )

    def _rarest_terms(self, phrases: DataFrame, n_lists: int) -> DataFrame:
        """Return each phrase's rarest terms and their offsets, rarest first. Drop phrases with a word not in the corpus."""
        terms = phrases.selectExpr(
            "phrase", "words", "posexplode(words) AS (offset, term)"
        )
        frequencies = (
            self._lists_of(terms.select("term"))
            .groupBy("term")
            .agg(*aliased_columns(frequency="count(*)"))
        )
        entry = named_struct(
            frequency="coalesce(frequency, 0)", offset="offset", term="term"
        )
        return checkpoint(
            terms.join(checkpoint(frequencies), "term", "left")
            .groupBy("phrase", "words")
            .agg(
                *aliased_columns(
                    rarest=f"slice(sort_array(collect_set({entry})), 1, {n_lists})"
                )
            )
            .where("rarest[0].frequency > 0")
            .drop("words")
        )

    def _intersect(self, rarest_terms: DataFrame, slop: int, n_lists: int) -> DataFrame:
        """Find candidate start positions by intersecting the rarest terms' posting lists, each shifted back by its offset."""
        shifts = f"explode(sequence(0, {slop})) AS shift" if slop else "0 AS shift"
        candidates = (
            self.postings.join(
                broadcast_if_small(rarest_terms), expr("term = rarest[0].term")
            )
            .selectExpr("*", shifts)
            .selectExpr(
                "phrase",
                "doc_key",
                "position - shift - rarest[0].offset AS start",
                "rarest",
            )
            .where("start >= 0")
        )
        # A phrase with fewer than n_lists words reuses its last posting list.
        entries = {
            rank: f"rarest[least({rank}, size(rarest) - 1)]"
            for rank in range(1, n_lists)
        }
        join_keys = [
            f"xxhash64(doc_key, {entry}.term, start + {entry}.offset) AS posting_{rank}"
            for rank, entry in entries.items()
        ]
        candidates = candidates.selectExpr("phrase", "doc_key", "start", *join_keys)
        for rank, entry in entries.items():
            postings = self._lists_of(
                rarest_terms.selectExpr(f"{entry}.term AS term")
            ).selectExpr("*", shifts)
            posting_keys = postings.selectExpr(
                f"xxhash64(doc_key, term, position - shift) AS posting_{rank}"
            )
            candidates = candidates.join(
                posting_keys, f"posting_{rank}", "left_semi"
            ).drop(f"posting_{rank}")
        return candidates.distinct()

    def _lists_of(self, terms: DataFrame) -> DataFrame:
        return self.postings.join(
            broadcast_if_small(checkpoint(terms.distinct())), "term", "left_semi"
        )

    def _passages(self, candidates: DataFrame, overlap: int) -> DataFrame:
        """Split candidate documents into overlapping blocks of words to keep joined rows small."""
        doc_keys = broadcast_if_small(
            checkpoint(candidates.select("doc_key").distinct())
        )
        block = f"slice(words, int(block) * {_PASSAGE_WORDS} + 1, {_PASSAGE_WORDS + overlap})"
        blocks = f"transform(sequence(0, size(words) DIV {_PASSAGE_WORDS}), block -> {block})"
        return (
            self.docs.selectExpr("doc_id", "text", f"{DOC_KEY} AS doc_key")
            .join(doc_keys, "doc_key", "left_semi")
            .distinct()
            .selectExpr("doc_id", "doc_key", f"{tokenize_words('text')} AS words")
            .selectExpr(
                "doc_id", "doc_key", f"posexplode({blocks}) AS (block, passage)"
            )
        )


def _extract_raw_words(text_expr: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), {literal(_WORD_PATTERN)}, 0)"


def _ascii_lower(word_expr: str) -> str:
    """Build SQL that lowercases only A-Z. ``lower`` is much faster than ``translate``, but also changes non-ASCII letters."""
    translated = f"translate({word_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return f"if(octet_length({word_expr}) = length({word_expr}), lower({word_expr}), {translated})"
