"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldwise.runtime import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document key copy size count group kept shard epoch ids draw queue fingerprint n_words a.b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed: int, n_words: int, vocab_size: int = 50_000) -> str:
    """Generate random text with twelve words per line."""
    words = [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_corpus(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with ``SCHEMA`` plus an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def make_document_rows(
    texts: Sequence[str | None], lang: str = "en", source: str = "web", first: int = 0
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts, first)]


# Covers nulls in every column; empty, blank and very long texts; unusual whitespace; a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (-1, None, "en", "web"),
    (-2, "", "en", "web"),
    (-3, " \t\r\n\x0b\x0c", None, None),
    (-4, "One", "en", None),
    (-5, "Ünï code  ÉTÉ 😀\x1f x\r\n", None, "web"),
    (-6, make_random_text(906, 70_000), "en", "web"),
    (-7, make_random_text(907, 80), "en", "web"),
    (-7, make_random_text(907, 80), "en", "web"),
    (-7, make_random_text(908, 80), None, None),
    (None, make_random_text(909, 80), "en", "web"),
    (None, None, None, None),
]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted by ``repr`` so that the ordering is null-safe."""
    return sorted(map(tuple, rows), key=repr)
