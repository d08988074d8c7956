"""Collocation extraction, ranked by symmetric conditional probability (da Silva and Lopes, 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from foldwise.llm.documents import text_bytes
from foldwise.llm.phrase_counts import find_frequent_phrases
from foldwise.operators.joins import salted_join
from foldwise.runtime import scratch_folder, stored, tidy_step

UNKNOWN_LANG = "und"
SCORE_SCALE = 1_000_000
# Buckets per language in each round of top-k selection. Each round re-ranks the previous round's top phrases.
_RANKING_SHARES = (2**12, 2**6, 1)


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    n_best: int = 2000,
    subsumption_percent: int = 50,
    n_shards: int = 3,
    table_cells: int = 2**24,
) -> DataFrame:
    """Return each language's top ``n_best`` phrases of 2 to ``max_words`` words occurring at least ``min_count`` times.

    ASCII letters are lowercased, words are split on spaces and tabs, and phrases never span lines or any of ``.,;:!?``.
    Overlapping occurrences are counted. A phrase with count ``a`` is split at each word boundary; if its two parts have
    counts ``l`` and ``r``, the split scores ``SCORE_SCALE * a * a / (l * r)``, rounded down. ``score`` is the minimum,
    with ties going to the first split. A phrase is dropped if a longer frequent phrase containing it accounts for at
    least ``subsumption_percent`` of its occurrences. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the
    language's word count ``n``, and ``score``. Score ties are broken by descending ``a``, then phrase in UTF-8 order.

    ``n_shards`` and ``table_cells`` (one byte each, broadcast to every task) only affect how many false-positive
    candidates are counted. Null text is treated as empty, a null language as ``UNKNOWN_LANG``, and texts are never
    truncated. Duplicate rows are all counted. Ids and other columns are ignored, and empty input produces empty output.
    """
    if max_words < 2:
        raise ValueError("a phrase has at least two words")
    spark = docs.sparkSession
    texts = docs.select(
        coalesce("lang", lit(UNKNOWN_LANG)).alias("lang"), text_bytes().alias("text")
    )
    path = scratch_folder(spark, "collocations")
    with tidy_step(spark):
        counts, word_totals = find_frequent_phrases(
            texts, min_count, max_words, n_shards, table_cells
        )
        counts = stored(counts.withColumn("phrase", col("phrase").cast("string")))
        ranked = _select_top_phrases(
            _score_phrases(counts, subsumption_percent), n_best
        ).join(word_totals, "lang")
        return stored(
            ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), path
        )


def _score_phrases(counts: DataFrame, subsumption_percent: int) -> DataFrame:
    """Score each multi-word phrase by its lowest-scoring split, dropping phrases subsumed by a longer one."""
    subphrases = (
        counts.filter("length > 1")
        .selectExpr(
            "lang",
            "phrase AS whole",
            "count AS a",
            "length",
            "explode(sequence(1, length - 1)) AS cut",
        )
        .selectExpr("*", "posexplode(array(cut, cut - length)) AS (side, n_words)")
        .selectExpr(
            "lang",
            "whole",
            "a",
            "cut",
            "side",
            "substring_index(whole, ' ', n_words) AS phrase",
        )
    )
    # Subphrases of a frequent phrase are also frequent, so an inner join is safe. Salt it, as common words cause skew.
    subphrases = stored(
        salted_join(
            subphrases, counts.drop("length"), ["lang", "phrase"], col("whole"), "inner"
        )
    )
    # Checking prefixes and suffixes is enough: a subsumed phrase is also subsumed by a one-word extension of itself.
    subsumed = subphrases.filter(
        f"100 * a >= {subsumption_percent} * count AND contains(phrase, ' ')"
    )
    min_split = expr(
        f"min(struct({SCORE_SCALE} * {_decimal_sql('a')} * a div ({_decimal_sql('l')} * r) AS score, cut, l, r))"
    )
    return (
        subphrases.groupBy("lang", "whole", "a", "cut")
        .agg(
            expr("max(count) FILTER (WHERE side = 0) AS l"),
            expr("max(count) FILTER (WHERE side = 1) AS r"),
        )
        .groupBy("lang", col("whole").alias("phrase"), "a")
        .agg(min_split.alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
        .join(
            subsumed.select("lang", "phrase").hint("merge"), ["lang", "phrase"], "anti"
        )
    )


def _decimal_sql(name: str) -> str:
    return f"CAST({name} AS decimal(19, 0))"


def _select_top_phrases(scored: DataFrame, n_best: int) -> DataFrame:
    for n_buckets in _RANKING_SHARES:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), n_buckets))
        rank = (
            row_number()
            .over(window.orderBy(desc("score"), desc("a"), "phrase"))
            .cast("long")
        )
        scored = scored.withColumn("rank", rank).filter(col("rank") <= n_best)
    return scored
