"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = [
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ka",
    "le",
    "mi",
    "no",
    "pu",
    "ré",
    "si",
    "to",
    "vü",
    "wa",
    "zo",
]

FAKE_TOXIC_WORDS = [
    "grumbex",
    "grumbexed",
    "grumbexing",
    "snarqy",
    "snarqyish",
    "plontch",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "?!",
    "\x00",
    "one",
    "\ufeffmark",
    "İß ΣΑΣ \U0001f600 日本語",
    "a\r\nb\tc\n",
]

# Output and internal column names used by operators, added to the input to test name collisions.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "size",
    "digest",
    "doc_key",
    "found",
    "matches",
    "node",
    "part",
    "we`ird.name",
)


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words. Different seeds share a vocabulary but rarely share word sequences."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    """Generate a text of ``count`` synthetic words."""
    return " ".join(words(seed, count))


def insulting(seed: int, count: int, toxic_words: list[str] = FAKE_TOXIC_WORDS) -> str:
    """Generate synthetic text with a few fake toxic words inserted at random positions."""
    rng = random.Random(seed)
    tokens = words(seed, count)
    for _ in range(2 + count // 60):
        tokens.insert(rng.randrange(count), rng.choice(toxic_words))
    return " ".join(tokens)


def make_corpus(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts using their 0-based index as the ID."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value ``mine``."""
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)
