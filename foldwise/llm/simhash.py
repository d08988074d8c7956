"""Near-duplicate detection using SimHash (Charikar, 2002) and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs in at
most one bit. Each segment is therefore indexed once per bit with that bit as a wildcard, equal variants are joined,
and the candidates are verified against the full fingerprint. The segments are about twice as long as those of an
exact-match search, which produces far fewer false positives in a large corpus.

Only distinct fingerprints are searched, so a group of exact duplicates costs the same as one document.

All joins are sort-merge joins. Spark estimates the size of an exploded table from its input rows, and would otherwise
collect millions of variants on the driver to broadcast them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    isnull,
    least,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from foldwise.llm.components import connected_components
from foldwise.llm.documents import distinct_documents, document_key, text_bytes
from foldwise.runtime import materialize, ship_package, get_shuffle_partitions, stored

BITS = 64
HASH_SEED = 42
# A segment match is verified pairwise if either side has at most this many fingerprints.
MAX_BUCKET_SIZE = 64
_SHINGLES_PER_BATCH = 65_535


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash. Each bit is set if it is set in over half of the word shingle hashes."""
    words = text.lower().split()
    shifted = [
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLES_PER_BATCH].astype(">u8").view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest id) for each row.

    A group is a connected component of documents linked by fingerprints within Hamming distance ``max_distance``.
    ASCII letters are lowercased, and a text shorter than a shingle is treated as one shingle. A text with no words
    (including null) has fingerprint 0 and is grouped like any other. Duplicate rows each get a result, and
    ``component_id`` is null only if every id in the group is null. Texts are never truncated.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one row per ``near_duplicate_groups`` group, keeping the row with the smallest id.

    Ties are broken by the smallest text hash.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance)
    representatives = (
        grouped.filter(col("document") == col("first")).select("document").distinct()
    )
    # Avoid a semi-join: Spark would push it below the row deduplication and shuffle the texts twice.
    return distinct_documents(docs).join(representatives, "document").select("row.*")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"shingle_words must be positive and max_distance between 0 and {BITS // 2 - 1}"
        )
    ship_package(docs.sparkSession)

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    # Salt the final join key to avoid skew when many documents share a fingerprint.
    salt = pmod(F.hash("document"), lit(get_shuffle_partitions(docs.sparkSession)))
    rows = stored(
        docs.select(
            document_key().alias("document"),
            fingerprint(text_bytes()).alias("fingerprint"),
        )
    )
    rows = rows.withColumn("salt", salt)
    sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
    fingerprints = stored(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("own_first"), collect_set("salt").alias("salts")
        )
    )

    components = connected_components(
        find_near_duplicate_pairs(fingerprints.select("fingerprint"), max_distance)
    )
    components = components.toDF("fingerprint", "component").hint("merge")
    members = materialize(components.join(fingerprints.drop("salts"), "fingerprint"))
    representatives = materialize(
        members.groupBy("component").agg(F.min("own_first").alias("group_first"))
    )
    assignments = members.drop("own_first").join(
        representatives.hint("merge"), "component"
    )
    groups = fingerprints.join(assignments.hint("merge"), "fingerprint", "left").select(
        "fingerprint",
        explode("salts").alias("salt"),
        coalesce("group_first", "own_first")["document"].alias("first"),
    )
    return rows.join(groups.hint("merge"), ["fingerprint", "salt"])


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs ``a``, ``b`` of the distinct fingerprints within Hamming distance ``max_distance``.

    The result may contain duplicate pairs. Matches with more than ``max_bucket_size`` fingerprints on both sides are
    searched recursively on their remaining bits instead of being compared pairwise. This does not miss any pairs.
    """
    return reduce(
        DataFrame.unionByName,
        _find_pairs_by_level(fingerprints, max_distance, max_bucket_size),
    )


def _find_pairs_by_level(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    n_segments = max_distance // 2 + 1
    members = fingerprints.select(
        lit(0).alias("bucket"), "fingerprint", col("fingerprint").alias("bits")
    )
    width = BITS
    while True:
        segments = _split_segments(members, width, n_segments)
        matches = materialize(_match_segments(segments, -(-width // n_segments)))
        width -= width // n_segments
        # With very few bits remaining, a match cannot contain many distinct fingerprints.
        is_oversized = (col("smaller_side") > max_bucket_size) & lit(
            width >= 2 * n_segments
        )
        yield _verify_candidates(matches.filter(~is_oversized), segments, max_distance)
        if matches.filter(is_oversized).isEmpty():
            return
        hot_keys = matches.filter(is_oversized).select(
            "segment",
            explode(array_distinct(array("low", "high"))).alias("value"),
            xxhash64("segment", "low", "high").alias("bucket"),
        )
        hot_segments = segments.join(hot_keys.hint("merge"), ["segment", "value"])
        members = materialize(
            hot_segments.select("bucket", "fingerprint", col("rest").alias("bits"))
        )


def _bit_range(start: int, end: int) -> Column:
    """Extract the bit range ``[start, end)`` from the ``bits`` column, shifted to the low-order bits."""
    if start == end:
        return lit(0).cast("long")
    return shiftrightunsigned(shiftleft("bits", BITS - end), BITS - end + start)


def _split_segments(members: DataFrame, width: int, n_segments: int) -> DataFrame:
    """Return a row per fingerprint and ``segment`` of its bucket, with its ``value`` and remaining bits (``rest``)."""
    boundaries = [width * i // n_segments for i in range(n_segments + 1)]
    segment_structs = [
        struct(
            xxhash64("bucket", lit(start)).alias("segment"),
            _bit_range(start, end).alias("value"),
            shiftleft(_bit_range(end, width), start)
            .bitwiseOR(_bit_range(0, start))
            .alias("rest"),
        )
        for start, end in pairwise(boundaries)
    ]
    return members.select("fingerprint", inline(array(*segment_structs)))


def _match_segments(segments: DataFrame, segment_bits: int) -> DataFrame:
    """Return each segment's value pairs ``low``, ``high`` that are equal or differ in one bit.

    Variants are built from distinct values, so at most two rows share a variant: one per value of the wildcard bit.
    """
    # Each value explodes into many variants, so keep the full partition count even when the input is small.
    values = segments.groupBy("segment", "value").count()
    repartitioned = values.repartition(
        get_shuffle_partitions(values.sparkSession), "value"
    )
    wildcards = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(segment_bits))
    )
    variants = repartitioned.withColumn("wildcard", explode(wildcards)).select(
        "segment",
        "wildcard",
        col("value").bitwiseOR(col("wildcard")).alias("variant"),
        "value",
        "count",
    )
    join_keys = ["variant", "wildcard", "segment"]
    is_bit_set = col("variant") == col("value")
    zeros = variants.filter(~is_bit_set).select(*join_keys, col("count").alias("n_low"))
    ones = variants.filter(is_bit_set).select(*join_keys, col("count").alias("n_high"))
    low = col("variant").bitwiseXOR(col("wildcard"))
    near_matches = zeros.join(ones.hint("merge"), join_keys).select(
        "segment", low, "variant", least("n_low", "n_high")
    )
    exact_matches = values.filter(col("count") > 1).select(
        "segment", "value", "value", "count"
    )
    return near_matches.union(exact_matches).toDF(
        "segment", "low", "high", "smaller_side"
    )


def _verify_candidates(
    matches: DataFrame, segments: DataFrame, max_distance: int
) -> DataFrame:
    segment_index = segments.select("segment", "value", "fingerprint").hint("merge")
    candidates = matches.join(
        segment_index.toDF("segment", "low", "a"), ["segment", "low"]
    ).join(segment_index.toDF("segment", "high", "b"), ["segment", "high"])
    is_near_duplicate = bit_count(col("a").bitwiseXOR(col("b"))) <= max_distance
    is_canonical_pair = (col("low") != col("high")) | (col("a") < col("b"))
    return candidates.filter(is_near_duplicate & is_canonical_pair).select("a", "b")
