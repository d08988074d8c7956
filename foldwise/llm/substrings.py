"""Word-level substring deduplication using seed-and-extend matching.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the word n-gram with the minimum hash in each window as
   its anchor. Identical windows select the same anchor, but only about one word in ten starts an anchor.
2. Anchors that occur more than once become seeds. Each occurrence is joined to a reference occurrence, the pivot,
   and the match is extended word by word in both directions. A passage in n documents costs n comparisons.
3. Two occurrences may share a longer match with each other than with the pivot. Windows that extend past the pivot
   match are therefore compared with each other by hash, so no duplicate is missed.
4. The matches in each document are merged into maximal spans and removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    call_function,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    inline,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from foldwise.llm.documents import distinct_documents, document_key, slices, text_bytes
from foldwise.runtime import ship_package, stored, materialize_steps

# To limit skew, frequent anchors are salted into groups of about this many occurrences, each with a copy of the pivot.
OCCURRENCES_PER_GROUP = 256
_MAX_GROUPS = 2**18
_BYTES_PER_BATCH = 2**19
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_OFFSET_MASK = np.uint64(0xFFFF)
_ANCHOR_FIELDS = "anchor long, at int, n_before int, n_after int"
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("repeats", pa.list_(_SPAN_TYPE)),
        ("kept_text", pa.binary()),
    ]
)


def remove_repeats(
    docs: DataFrame, min_words: int = 35, anchor_words: int = 16
) -> DataFrame:
    """Remove every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    All occurrences are removed, including those within a single document. Each output row has ``doc_id``,
    ``n_words``, ``n_removed``, ``repeats`` (maximal word ranges, end exclusive) and ``kept_text`` (original whitespace
    preserved). Nothing is removed from null, empty or short texts. Rows with the same id and text count as one
    document, not as duplicates of each other. Texts are never truncated. ``anchor_words`` only affects performance:
    shorter anchors are fewer in number but produce more chance matches.
    """
    if not 1 <= anchor_words <= min_words <= _OFFSET_MASK:
        raise ValueError(f"1 <= anchor_words <= min_words <= {_OFFSET_MASK} must hold")
    ship_package(docs.sparkSession)
    search = _RepeatSearch(min_words, anchor_words)
    add_context = partial(search.with_flanks, docs=docs)
    spans = materialize_steps(
        docs,
        [
            search.anchors,
            _find_repeated_anchors,
            add_context,
            search.extended,
            search.repeated_spans,
        ],
    )

    removal_udf = arrow_udf(
        _remove_spans,
        "n_words long, repeats array<struct<start: int, end: int>>, kept_text binary",
    )
    texts = _keyed_texts(docs).join(spans, "document", "left")
    results = texts.select("document.doc_id", removal_udf("text", "spans").alias("cut"))
    n_removed = aggregate(
        "cut.repeats",
        lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    kept_text = col("cut.kept_text").cast("string")
    return results.select(
        "doc_id",
        "cut.n_words",
        n_removed.alias("n_removed"),
        "cut.repeats",
        kept_text.alias("kept_text"),
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), text_bytes().alias("text"))


@dataclass(frozen=True)
class _RepeatSearch:
    min_words: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Number of words in a window that are not part of its anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, docs: DataFrame) -> DataFrame:
        """Return each ``anchor`` with its word position ``at`` and the extent of the windows that selected it."""
        texts = _keyed_texts(docs)

        def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch["text"], _BYTES_PER_BATCH):
                    yield self._winnow(batch[rows])

        return texts.mapInArrow(
            winnow, f"{texts.select('document').schema.toDDL()}, {_ANCHOR_FIELDS}"
        )

    def _winnow(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        text_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in batch["text"].to_pylist()
        ]
        word_counts = np.array([len(hashes) for hashes in text_hashes])
        row_idx = np.repeat(np.arange(len(word_counts)), word_counts)
        position = (
            np.arange(len(row_idx)) - (np.cumsum(word_counts) - word_counts)[row_idx]
        )
        word_hashes = np.concatenate(
            [*text_hashes, np.zeros(self.min_words, np.uint64)]
        )

        ngram_hashes = np.zeros(len(row_idx) + self.reach, np.uint64)
        for offset in range(self.anchor_words):
            ngram_hashes *= _ODD_MULTIPLIER
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        # Pack the offset into the low bits so a single minimum gives both the smallest hash and its leftmost position.
        ranks = ngram_hashes & ~_OFFSET_MASK
        min_ranks = ranks[: len(row_idx)].copy()
        for offset in range(1, self.reach + 1):
            np.minimum(
                min_ranks,
                ranks[offset : offset + len(row_idx)] | np.uint64(offset),
                out=min_ranks,
            )

        window_starts = np.flatnonzero(
            position + self.min_words <= word_counts[row_idx]
        )
        selected_idx = window_starts + (min_ranks[window_starts] & _OFFSET_MASK).astype(
            np.int64
        )
        is_first = np.diff(selected_idx, prepend=-1) != 0
        is_last = np.diff(selected_idx, append=-1) != 0
        anchor_idx = selected_idx[is_first]
        return pa.record_batch(
            {
                "document": batch["document"].take(row_idx[anchor_idx]),
                "anchor": ngram_hashes[anchor_idx].view(np.int64),
                "at": position[anchor_idx].astype(np.int32),
                "n_before": (anchor_idx - window_starts[is_first]).astype(np.int32),
                "n_after": (window_starts[is_last] + self.reach - anchor_idx).astype(
                    np.int32
                ),
            }
        )

    def with_flanks(self, seeds: DataFrame, docs: DataFrame) -> DataFrame:
        """Return one row per seed, with the context words ``before`` and ``after`` its anchor, nearest first.

        If the same anchor and context occur elsewhere in the document, only that position is stored, in ``twin_at``.
        """
        texts = distinct_documents(docs.select("doc_id", "text"))
        seeded = texts.select(
            "document", col("row.text").cast("binary").alias("text")
        ).join(seeds, "document")

        def extract_context(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices(batch["text"], _BYTES_PER_BATCH):
                    yield self._flanks(batch[rows])

        fields = f"{_ANCHOR_FIELDS}, n_occurrences long, is_pivot boolean, twin_at int, before binary, after binary"
        contexts = seeded.mapInArrow(
            extract_context, f"{seeded.select('document').schema.toDDL()}, {fields}"
        )
        return contexts.withColumns(
            {side: col(side).cast("string") for side in ("before", "after")}
        )

    def _flanks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [text.split() for text in batch["text"].to_pylist()]
        rows = pc.list_parent_indices(batch["seeds"])
        seeds = pa.RecordBatch.from_struct_array(pc.list_flatten(batch["seeds"]))
        columns = rows, *(
            seeds[name] for name in ("anchor", "at", "n_before", "n_after", "is_pivot")
        )
        first_positions = {}
        duplicate_of = []
        before = []
        after = []
        for row, anchor, pos, n_before, n_after, is_pivot in zip(
            *(np.asarray(values).tolist() for values in columns)
        ):
            end = pos + self.anchor_words
            context = b" ".join(reversed(words[row][pos - n_before : pos])), b" ".join(
                words[row][end : end + n_after]
            )
            first_pos = first_positions.setdefault((row, anchor, context), pos)
            is_duplicate = first_pos != pos and not is_pivot
            duplicate_of.append(first_pos if is_duplicate else None)
            before.append(None if is_duplicate else context[0])
            after.append(None if is_duplicate else context[1])
        return (
            seeds.add_column(0, "document", batch["document"].take(rows))
            .append_column("twin_at", pa.array(duplicate_of, pa.int32()))
            .append_column("before", pa.array(before, pa.binary()))
            .append_column("after", pa.array(after, pa.binary()))
        )

    def extended(self, contexts: DataFrame) -> DataFrame:
        """Pair each occurrence with its pivot and count the matching words to the ``left`` and ``right``."""
        n_groups = least(
            ceil(col("n_occurrences") / OCCURRENCES_PER_GROUP), lit(_MAX_GROUPS)
        )
        groups = when(col("is_pivot"), sequence(lit(0), n_groups - 1))
        salted = contexts.withColumn(
            "group", explode(groups.otherwise(array(pmod(_place(), n_groups))))
        )
        pivot_window = (
            Window.partitionBy("anchor", "group")
            .orderBy(desc("is_pivot"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        same_doc_match = struct(
            "document", col("twin_at").alias("at"), "before", "after"
        )
        pivot = first(struct("document", "at", "before", "after")).over(pivot_window)
        matches = (
            salted.withColumn(
                "pivot", when(col("twin_at").isNull(), pivot).otherwise(same_doc_match)
            )
            .filter(~col("is_pivot"))
            .withColumns(
                {"left": _match_length("before"), "right": _match_length("after")}
            )
        )
        pivot_pos = col("pivot").dropFields("before", "after").alias("pivot")
        return matches.select(
            "anchor",
            "document",
            "at",
            pivot_pos,
            "left",
            "right",
            self._open_windows().alias("open"),
        )

    def _open_windows(self) -> Column:
        """Return an occurrence's windows that differ from the pivot's but could still match a third occurrence."""

        def hash_window(n_left: Column) -> Column:
            left = call_function("substring_index", col("before"), lit(" "), n_left)
            right = call_function(
                "substring_index", col("after"), lit(" "), self.reach - n_left
            )
            return struct(
                (col("at") - n_left).alias("start"),
                xxhash64(n_left, left, right).alias("flanks"),
            )

        left_counts = sequence(self.reach - col("n_after"), col("n_before"))
        unmatched = F.filter(
            left_counts,
            lambda n_left: (n_left > col("left"))
            | (self.reach - n_left > col("right")),
        )
        is_partial_match = (col("left") < col("n_before")) | (
            col("right") < col("n_after")
        )
        return when(
            is_partial_match & (col("n_occurrences") > 2),
            transform(unmatched, hash_window),
        )

    def repeated_spans(self, matches: DataFrame) -> DataFrame:
        """Return the duplicate word ``spans`` for each ``document``. Spans may overlap."""
        pos = col("at")
        left = col("left")
        right = col("right")
        pivot_spans = (
            matches.filter(left + right >= self.reach)
            .select("left", "right", inline(array(struct("document", "at"), "pivot")))
            .select(
                "document",
                (pos - left).alias("start"),
                (pos + self.anchor_words + right).alias("end"),
            )
        )
        windows = matches.select("anchor", "document", inline("open"))
        duplicate_windows = stored(
            windows.groupBy("flanks", "anchor").count().filter(col("count") > 1)
        )
        window_spans = windows.join(duplicate_windows, ["flanks", "anchor"]).select(
            "document", "start", (col("start") + self.min_words).alias("end")
        )
        spans = pivot_spans.unionByName(window_spans)
        return spans.groupBy("document").agg(
            collect_set(struct("start", "end")).alias("spans")
        )


def _place() -> Column:
    return xxhash64("document", "at")


def _find_repeated_anchors(anchors: DataFrame) -> DataFrame:
    """Return the anchors that occur more than once in the corpus, grouped by ``document``.

    The counts are materialized before the join; otherwise adaptive query execution won't split skewed anchors.
    """
    counts = anchors.groupBy("anchor").agg(
        count("*").alias("n_occurrences"), F.min(_place()).alias("pivot")
    )
    repeated = stored(counts.filter(col("n_occurrences") > 1))
    is_pivot = (_place() == col("pivot")).alias("is_pivot")
    seed = struct("anchor", "at", "n_before", "n_after", "n_occurrences", is_pivot)
    return (
        anchors.join(repeated, "anchor")
        .groupBy("document")
        .agg(collect_set(seed).alias("seeds"))
    )


def _match_length(side: str) -> Column:
    """Count the consecutive words that an occurrence shares with its pivot on one side of the anchor."""
    context = col(side)
    pivot_context = col("pivot")[side]
    is_match = zip_with(
        split(context, " "),
        split(pivot_context, " "),
        lambda a, b: a.eqNullSafe(b) & (a != ""),
    )
    return when(context.eqNullSafe(pivot_context), col(f"n_{side}")).otherwise(
        array_position(is_match, False).cast("int") - 1
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = [
        pa.array(
            [
                _remove_spans_from_text(text.as_py(), text_spans.values)
                for text, text_spans in zip(texts[rows], spans[rows])
            ],
            _REMOVAL_RESULT_TYPE,
        )
        for rows in slices(texts, _BYTES_PER_BATCH)
    ]
    return pa.chunked_array(chunks, _REMOVAL_RESULT_TYPE).combine_chunks()


def _remove_spans_from_text(
    text: bytes, spans: pa.StructArray | None
) -> tuple[int, list[tuple[int, int]], bytes]:
    """Return the word count, the merged spans, and the text without those spans or their trailing whitespace."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    is_word_start = is_space[:-1] & ~is_space[1:]
    if spans is None:
        return np.count_nonzero(is_word_start), [], text
    order = np.argsort(spans.field("start").to_numpy())
    starts, ends = spans.field("start").to_numpy()[order], np.maximum.accumulate(
        spans.field("end").to_numpy()[order]
    )
    is_gap = starts[1:] > ends[:-1]
    starts, ends = starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]
    offsets = np.append(np.flatnonzero(is_word_start), len(text))
    kept_text = b"".join(
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    )
    return len(offsets) - 1, list(zip(starts.tolist(), ends.tolist())), kept_text
