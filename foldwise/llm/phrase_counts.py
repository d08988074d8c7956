"""Count all frequent phrases exactly using dynamic itemset counting (Brin et al., 1997).

The corpus is split into shards that are scanned cyclically. Single words are counted from the first scan. An n-word
phrase becomes a candidate as soon as its (n-1)-word prefix and suffix have both reached the threshold, so phrases of
all lengths are counted in the same scans. A counter stops once it has covered every shard and is kept only if frequent.

Tasks use a fixed-size hash table to look up which phrases reached the threshold and in which scan. A collision can
only start a counter early or unnecessarily. It still runs for exactly one cycle, so table size never affects counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from foldwise.functions import draws
from foldwise.llm.documents import (
    from_byte_buffer,
    to_byte_buffer,
    join_binaries,
    concat_ranges,
    run_starts,
    slices,
)
from foldwise.runtime import ship_package, stored, materialize_steps, temporary_folder

# Words are delimited by spaces or tabs. These bytes also delimit words and additionally end the current phrase.
PHRASE_BREAKS = b".,;:!?\n\v\f\r"
_BYTE_CLASS = np.array(
    [2 if byte in PHRASE_BREAKS else int(byte in b" \t") for byte in range(256)],
    np.uint8,
)
_BYTES_PER_BLOCK = 2**22
_WORDS_PER_BUCKET = 2**20
_NEVER = 255
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

# Blocks are dictionary-encoded. ``words`` holds the distinct words, and ``codes`` holds one value per occurrence: twice
# the word's dictionary index, plus one if it can continue a phrase from the previous word.
_BLOCKS_SCHEMA = "lang string, n_words long, words binary, codes binary, shard int"
# A cohort holds the counters for phrases of one length that were first counted in scan ``since``. ``cells`` holds the
# hash table indices of the phrases that have reached the threshold.
_COHORT_KEYS = ["lang", "length", "since", "bucket"]
_COUNTERS_SCHEMA = (
    "lang string, length int, since int, bucket int, phrases binary, counts binary"
)
_MERGED_SCHEMA = f"{_COUNTERS_SCHEMA}, cells array<int>"


def find_frequent_phrases(
    texts_df: DataFrame, min_count: int, max_words: int, n_shards: int, table_cells: int
) -> tuple[DataFrame, DataFrame]:
    """Find the frequent phrases per ``lang`` in the binary ``text`` column, lowercasing ASCII letters only.

    Returns two DataFrames: each ``phrase`` with its ``length`` and ``count``, and the word total ``n`` per language.
    """
    if (
        min(min_count, n_shards) < 1
        or max_words * n_shards >= _NEVER
        or not 1 <= table_cells < 2**31
    ):
        raise ValueError(
            f"counts, shards and cells must be positive, with under {_NEVER} scans and 2^31 cells"
        )
    spark = texts_df.sparkSession
    ship_package(spark)
    with temporary_folder(spark, "shards") as temp_dir:
        blocks_df = stored(
            texts_df.mapInArrow(partial(_to_blocks, n_shards), _BLOCKS_SCHEMA),
            temp_dir,
            "zstd",
            partition_by="shard",
        )
        totals_df = stored(blocks_df.groupBy("lang").agg(F.sum("n_words").alias("n")))
        n_buckets = math.ceil(
            (totals_df.agg(F.max("n")).first()[0] or 1) / _WORDS_PER_BUCKET
        )
        cycle = _PhraseCountCycle(
            min_count, max_words, n_shards, table_cells, n_buckets
        )
        frequent_since = np.full(table_cells, _NEVER, np.uint8)
        scans = (
            partial(cycle.scan, blocks_df, frequent_since, scan_idx)
            for scan_idx in range(max_words * n_shards)
        )
        counters_df = materialize_steps(
            spark.createDataFrame([], _MERGED_SCHEMA).limit(0), scans
        )
    return (
        counters_df.drop("cells").mapInArrow(
            _explode_counters, "lang string, length int, phrase binary, count long"
        ),
        totals_df,
    )


def _to_blocks(
    n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        group_ids = (
            langs.indices.to_numpy() * n_shards + np.arange(len(batch)) % n_shards
        )
        order = np.argsort(group_ids, kind="stable")
        for rows in np.split(order, run_starts(group_ids[order]))[1:]:
            texts, (lang, shard) = batch["text"].take(rows), divmod(
                int(group_ids[rows[0]]), n_shards
            )
            for words, codes in (
                _dictionary_encode_words(texts[chunk])
                for chunk in slices(texts, _BYTES_PER_BLOCK)
            ):
                if len(codes):
                    block = {
                        "lang": langs.dictionary[lang : lang + 1],
                        "n_words": [len(codes)],
                        "words": _join_lines(words),
                    }
                    yield pa.record_batch(
                        block | {"codes": [codes.tobytes()], "shard": np.int32([shard])}
                    )


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    content, _ = to_byte_buffer(pc.ascii_lower(_join_lines(texts).view(pa.string())))
    byte_class = _BYTE_CLASS.take(content)
    starts, ends = (
        np.flatnonzero(np.diff(byte_class == 0, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    words = from_byte_buffer(
        content[byte_class == 0], np.append(0, (ends - starts).cumsum())
    ).dictionary_encode()
    continues_phrase = np.ones(len(starts) + 1, bool)
    continues_phrase[
        np.append(0, np.searchsorted(starts, np.flatnonzero(byte_class == 2)))
    ] = False
    return words.dictionary, words.indices.to_numpy() * 2 + continues_phrase[:-1]


def _join_lines(values: pa.Array) -> pa.Array:
    return join_binaries(values, [0, len(values)], b"\n")


def _split_lines(lines: pa.Array) -> pa.Array:
    return pc.split_pattern(lines, b"\n").flatten()


def _hash_phrases(phrases: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the polynomial hash of each phrase plus a trailing space, and the multiplier for appending a suffix."""
    content, offsets = to_byte_buffer(phrases)
    sizes = np.diff(offsets)
    powers = np.append(
        np.uint64(1), np.cumprod(np.full(sizes.max(initial=0) + 1, _HASH_BASE))
    )
    hashes = np.add.reduceat(
        content * powers.take(concat_ranges(0 * sizes, sizes)), offsets[:-1]
    )
    return hashes + powers[sizes] * np.uint64(ord(" ")), powers[sizes + 1]


def _hash_with_lang(lang: str, hashes: np.ndarray) -> np.ndarray:
    return draws.random_bits(zlib.crc32(lang.encode()), hashes.view(np.int64))


def _explode_counters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        phrases = pc.split_pattern(batch["phrases"], b"\n")
        parent_rows = batch.select(["lang", "length"]).take(
            pc.list_parent_indices(phrases)
        )
        counts = to_byte_buffer(batch["counts"])[0].view(np.int64)
        yield parent_rows.append_column("phrase", phrases.flatten()).append_column(
            "count", pa.array(counts)
        )


@dataclass(frozen=True)
class _PhraseCountCycle:
    min_count: int
    max_words: int
    n_shards: int
    table_cells: int
    n_buckets: int

    def scan(
        self,
        blocks_df: DataFrame,
        frequent_since: np.ndarray,
        scan_idx: int,
        counters_df: DataFrame,
    ) -> DataFrame:
        """Add one shard to the counters. Record in ``frequent_since`` the first scan in which each cell is frequent."""
        if 0 < scan_idx <= (self.max_words - 1) * self.n_shards:
            cells = self._frequent_cells(counters_df)
            frequent_since[cells] = np.minimum(frequent_since[cells], scan_idx)
        broadcast_table = blocks_df.sparkSession.sparkContext.broadcast(
            pa.compress(frequent_since, "zstd", asbytes=True)
        )
        shard_df = blocks_df.filter(col("shard") == scan_idx % self.n_shards).select(
            "lang", "words", "codes"
        )
        is_active = col("since") + self.n_shards > scan_idx
        partial_counts_df = shard_df.mapInArrow(
            partial(self._count, broadcast_table, scan_idx), _COUNTERS_SCHEMA
        )
        cohorts = partial_counts_df.union(
            counters_df.filter(is_active).drop("cells")
        ).groupBy(*_COHORT_KEYS)
        merged_df = cohorts.applyInArrow(
            lambda cohort: self._merge(scan_idx, cohort), _MERGED_SCHEMA
        )
        return merged_df.union(
            counters_df.filter(~is_active).withColumn("cells", lit(None))
        )

    def _frequent_cells(self, counters_df: DataFrame) -> np.ndarray:
        """Return the frequent cell indices, collected to the driver as a bitmap one eighth the size of the table."""
        grouped_cells = counters_df.select(explode("cells").alias("cell")).groupBy(
            expr("cell div 64 AS word")
        )
        word_idx, bits = (
            column.to_numpy()
            for column in grouped_cells.agg(expr("bit_or(shiftleft(1L, cell % 64))"))
            .toArrow()
            .columns
        )
        bitmap = np.zeros(self.table_cells // 64 + 1, "<i8")
        bitmap[word_idx] = bits
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    def _cells(self, lang_hashes: np.ndarray) -> np.ndarray:
        return (
            (lang_hashes >> np.uint64(32)) * np.uint64(self.table_cells)
            >> np.uint64(32)
        ).view(np.int64)

    def _count(
        self,
        broadcast_table: Broadcast,
        scan_idx: int,
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_since = np.frombuffer(
            pa.decompress(broadcast_table.value, self.table_cells, "zstd"), np.uint8
        )
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            lang = block["lang"][0].as_py()
            words = _split_lines(block["words"])
            codes = to_byte_buffer(block["codes"])[0]
            for length, candidates in enumerate(
                self._active(
                    frequent_since, scan_idx, lang, words, codes.view(np.int32)
                ),
                1,
            ):
                yield self._to_cohorts(lang, length, *candidates)

    def _active(
        self,
        frequent_since: np.ndarray,
        scan_idx: int,
        lang: str,
        words: pa.Array,
        codes: np.ndarray,
    ) -> Iterator[tuple]:
        """For each length, yield a block's active candidate phrases with their counts, first scans and hashes."""
        ids = (codes >> 1).astype(np.intp)
        continues_phrase = (codes & 1).astype(bool)
        word_hashes, word_multipliers = _hash_phrases(words)
        lang_hashes = _hash_with_lang(lang, word_hashes)
        n_active = len(words) * (scan_idx < self.n_shards)
        yield words[:n_active], np.bincount(ids)[:n_active], np.zeros(
            n_active, np.uint8
        ), lang_hashes[:n_active]

        # For the phrase at each position, track its hash and the first scan that can count phrases containing it.
        hashes = word_hashes.take(ids)
        ready_since = frequent_since.take(self._cells(lang_hashes)).take(ids)
        for length in range(2, self.max_words + 1):
            first_scan = np.maximum(ready_since[:-1], ready_since[1:])
            positions = np.flatnonzero(
                (first_scan <= scan_idx) & continues_phrase[1 : len(ready_since)]
            )
            first_scan = first_scan.take(positions)
            first_word = ids.take(positions)
            hashes[positions] = phrase_hashes = word_hashes.take(
                first_word
            ) + word_multipliers.take(first_word) * hashes.take(positions + 1)
            if length < self.max_words:
                ready_since = np.full(max(len(ready_since) - 1, 0), _NEVER, np.uint8)
                ready_since[positions] = np.maximum(
                    frequent_since.take(
                        self._cells(_hash_with_lang(lang, phrase_hashes))
                    ),
                    first_scan + 1,
                )

            active_idx = np.flatnonzero(
                first_scan.astype(np.int16) > scan_idx - self.n_shards
            )
            parts = (
                words.take(ids.take(positions.take(active_idx) + offset))
                for offset in range(length)
            )
            phrases = pc.binary_join_element_wise(*parts, b" ").dictionary_encode()
            unique_idx = np.empty(len(phrases.dictionary), np.intp)
            unique_idx[phrases.indices.to_numpy()] = active_idx
            yield phrases.dictionary, np.bincount(phrases.indices), first_scan[
                unique_idx
            ], _hash_with_lang(lang, phrase_hashes[unique_idx])

    def _to_cohorts(
        self,
        lang: str,
        length: int,
        phrases: pa.Array,
        counts: np.ndarray,
        first_scan: np.ndarray,
        lang_hashes: np.ndarray,
    ) -> pa.RecordBatch:
        cohort_ids = (
            lang_hashes.astype(np.uint32) % np.uint32(self.n_buckets) * np.int64(_NEVER)
            + first_scan
        )
        order = np.argsort(
            cohort_ids.astype(np.min_scalar_type(self.n_buckets * _NEVER)),
            kind="stable",
        )
        starts = run_starts(cohort_ids := cohort_ids[order])
        offsets, (bucket, first_scan) = np.append(starts, len(order)), np.divmod(
            cohort_ids[starts], _NEVER
        )
        keys = [
            pa.repeat(lang, len(starts)),
            *(
                column.astype(np.int32)
                for column in (0 * first_scan + length, first_scan, bucket)
            ),
        ]
        values = [
            join_binaries(phrases.take(order), offsets, b"\n"),
            from_byte_buffer(counts[order], offsets * counts.itemsize),
        ]
        return pa.record_batch([*keys, *values], [*_COHORT_KEYS, "phrases", "counts"])

    def _merge(self, scan_idx: int, cohort: pa.Table) -> pa.Table:
        lang, length, first_scan, _ = (cohort[name][0].as_py() for name in _COHORT_KEYS)
        encoded = _split_lines(cohort["phrases"].combine_chunks()).dictionary_encode()
        phrases = encoded.dictionary
        counts = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            counts,
            encoded.indices.to_numpy(),
            to_byte_buffer(cohort["counts"].combine_chunks())[0].view(np.int64),
        )
        is_frequent = counts >= self.min_count
        extensible = phrases.filter(is_frequent & (length < self.max_words))
        cells = self._cells(_hash_with_lang(lang, _hash_phrases(extensible)[0])).astype(
            np.int32
        )
        if first_scan + self.n_shards == scan_idx + 1:
            phrases = phrases.filter(is_frequent)
            counts = counts[is_frequent]
        merged = {
            "phrases": _join_lines(phrases),
            "counts": [counts.tobytes()],
            "cells": [cells],
        }
        return pa.table({name: cohort[name][:1] for name in _COHORT_KEYS} | merged)[
            : min(len(counts), 1)
        ]
