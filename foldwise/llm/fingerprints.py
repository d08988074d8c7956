"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022).

A sketch keeps every shingle hash in the lowest 1/scale of the hash range, so each shingle is sampled independently of
the rest of its document. Sketches therefore merge by union and, unlike fixed-size sketches, can estimate the
containment of a short text in a very long one. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from foldwise.llm.documents import WORD, document_key, let, text_or_empty, words
from foldwise.operators.joins import join_lookup
from foldwise.runtime import stored

SHINGLE_WORDS = 5
SCALE = 8
_MAX_HASH = 2**63 - 1


def scaled_sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """Return a text's sketch: its sorted, distinct sampled shingle hashes, about one per ``scale`` words.

    A text shorter than a shingle counts as one shingle. Blank or null text has an empty sketch, and a short text may
    have one too.
    """
    if min(shingle_words, scale) < 1:
        raise ValueError("shingle_words and scale must be positive")

    def hash_shingles(word_hashes: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            shingle_word_hashes = (
                get(word_hashes, start + offset) for offset in range(shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle_word_hashes), 1)

        starts = sequence(lit(0), greatest(size(word_hashes) - shingle_words, lit(0)))
        return when(
            size(word_hashes) > 0, transform(starts, hash_shingle_at)
        ).otherwise(array())

    return rescale(
        let(transform(words(text), lambda word: xxhash64(word)), hash_shingles), scale
    )


def rescale(hashes: Column, scale: int) -> Column:
    """Downsample hashes to a sketch. Rescaling a finer sketch equals sketching its text at the coarser ``scale``."""
    return sort_array(
        array_distinct(F.filter(hashes, lambda value: value <= _MAX_HASH // scale))
    )


def merge(left: Column, right: Column, scale: int = SCALE) -> Column:
    """Return the union of two sketches at the given ``scale``."""
    return rescale(concat(left, right), scale)


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of ``query`` shingles found in ``reference``; null if the ``query`` sketch is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def fingerprint_documents(
    docs: DataFrame,
    compare_with: Sequence[str] = (),
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Add a ``sketch`` column computed from ``text``, per row and without a shuffle.

    For each text column in ``compare_with``, also add ``<name>_sketch`` and ``in_<name>``, the containment of ``text``
    in that column. Existing columns with these names are replaced. A short text with an empty sketch falls back to
    exact containment over all its shingles, and a blank text is contained only in another blank text. Texts are never
    truncated.
    """

    def compute_containment(name: str) -> Column:
        exact = containment(
            *(
                scaled_sketch(text_or_empty(column), shingle_words, 1)
                for column in ("text", name)
            )
        )
        is_blank = ~text_or_empty(name).rlike(WORD)
        return coalesce(
            containment(col("sketch"), col(f"{name}_sketch")),
            exact,
            is_blank.cast("double"),
        )

    source_columns = {"sketch": "text"} | {
        f"{name}_sketch": name for name in compare_with
    }
    sketched = docs.withColumns(
        {
            target: scaled_sketch(text_or_empty(name), shingle_words, scale)
            for target, name in source_columns.items()
        }
    )
    return sketched.withColumns(
        {f"in_{name}": compute_containment(name) for name in compare_with}
    )


def merge_all_sketches(sketched: DataFrame) -> DataFrame:
    """Merge the ``sketch`` of every row, returning one row per ``hash`` because the result grows with the table.

    The union of two results is the sketch of both inputs, so a corpus sketch can be updated incrementally per batch.
    """
    return sketched.select(explode_outer("sketch").alias("hash")).dropna().distinct()


def containment_in_merged(sketched: DataFrame, merged_sketch: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``containment``, the estimated fraction of each document's shingles in a merged sketch.

    Both inputs must use the same shingle length and scale. An empty sketch yields null, and rows with the same id and
    text produce one result. Skewed hashes, shared by many documents, are spread across tasks.
    """
    hashes = stored(
        sketched.select(
            document_key().alias("document"), explode_outer("sketch").alias("hash")
        )
    )
    lookup = merged_sketch.select("hash", lit(True).alias("is_shared")).distinct()
    shared_fraction = try_divide(count("is_shared"), count("hash")).alias("containment")
    scores = (
        join_lookup(hashes, lookup, ["hash"], col("document"))
        .groupBy("document")
        .agg(shared_fraction)
    )
    return scores.select("document.doc_id", "containment")
