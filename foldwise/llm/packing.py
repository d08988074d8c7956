"""Pack documents into training sequences that each contain the sources in their target proportions.

Each source has a queue of its documents' tokens, scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
each round, a queue is credited its share of one sequence and emits as many whole tokens as its credit covers. The
fractional remainder, its deficit, carries over to the next round. When a queue is exhausted, its share is
redistributed to the others. The resulting token stream is split into sequences, so only the last one needs padding.

Credits grow linearly until the next queue is exhausted, so any task can compute the deficits left by all earlier
rounds. The combined output of all partitions is identical to that of a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    rank,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foldwise.functions.numeric import constant_array
from foldwise.llm.documents import run_starts, slices, text_or_empty
from foldwise.llm.prefix_sums import add_prefix_sums
from foldwise.llm.tokens import Vocabulary
from foldwise.runtime import ship_package, create_small_dataframe, stored

ID_TYPE = np.dtype("<u4")
# Limit the number of sources because the cost of placing a piece is linear in the number of queues.
MAX_SOURCES = 4096
# Each queue is sorted in buckets of about this many tokens to spread a large source across many tasks.
STRETCH_TOKENS = 2**17
_MAX_RANGES = 2**18
_BYTES_PER_BATCH = 2**21
_CREDITS_PER_BATCH = 2**16
_GOLDEN_RATIO = (1 + 5**0.5) / 2


@dataclass(frozen=True)
class RoundRobinSchedule:
    """A full deficit round-robin schedule. A queue's credit is its initial credit plus weight times a shared clock.

    A phase ends with the round in which a queue is exhausted, after which the clock rate (``paces``) increases.
    Zero-weight queues form a second tier, whose clock starts once the first tier is exhausted. Initial credits
    (``head_starts``) are fractions of a token that stagger small queues so they are not all served in the same round.
    """

    totals: np.ndarray
    weights: np.ndarray
    tiers: np.ndarray
    head_starts: np.ndarray
    first_quanta: np.ndarray
    first_rounds: np.ndarray
    phase_tiers: np.ndarray
    clocks: np.ndarray
    paces: np.ndarray

    @classmethod
    def of(
        cls, totals: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ) -> RoundRobinSchedule:
        totals = np.array(totals, np.int64)
        weights = np.array(weights, float)
        tiers = (weights == 0).astype(int)
        weights = np.where(tiers, totals, weights)
        initial_credits = np.arange(len(totals)) * _GOLDEN_RATIO % 1
        phases = []
        first_round = 0
        first_quanta = np.zeros(len(totals))
        for tier in (0, 1):
            clock = 0.0
            is_active = (tiers == tier) & (totals > 0)
            first_quanta[is_active] = (
                tokens_per_round * weights[is_active] / weights[is_active].sum()
            )
            while is_active.any():
                clock_rate = tokens_per_round / weights[is_active].sum()
                phases.append((first_round, tier, clock, clock_rate))
                next_finish_time = (
                    (totals - initial_credits)[is_active] / weights[is_active]
                ).min()
                n_rounds = max(1, int(np.ceil((next_finish_time - clock) / clock_rate)))
                first_round = first_round + n_rounds
                clock = clock + n_rounds * clock_rate
                is_active &= initial_credits + weights * clock < totals
        phase_arrays = map(np.array, zip(*phases, (first_round, 2, 0.0, 0.0)))
        return cls(totals, weights, tiers, initial_credits, first_quanta, *phase_arrays)

    def round_near(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Estimate, to within one round, when each of the given tokens of a queue is served."""
        first_phase, end_phase = np.searchsorted(
            self.phase_tiers, [self.tiers[queue], self.tiers[queue] + 1]
        )
        due_time = (token_offsets + 1 - self.head_starts[queue]) / self.weights[queue]
        phase = (
            first_phase
            + np.searchsorted(self.clocks[first_phase:end_phase], due_time)
            - 1
        )
        return self.first_rounds[phase] + (
            (due_time - self.clocks[phase]) / self.paces[phase]
        ).astype(np.int64)

    def rounds_serving(
        self, queue: int, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each token range's index with every round that serves part of the range."""
        stride = max(1, int(self.first_quanta[queue]) - 1)
        range_idx, step = _expand_ranges(0 * starts, (ends - starts - 1) // stride + 1)
        token_offsets = np.minimum(
            starts[range_idx] + step * stride, ends[range_idx] - 1
        )
        rounds = np.maximum(self.round_near(queue, token_offsets) - 1, 0)
        for _ in range(2):
            rounds += self._served(queue, rounds + 1) <= token_offsets
        unique_idx = run_starts(range_idx, rounds)
        return range_idx[unique_idx], rounds[unique_idx]

    def turns(
        self, queue: int, rounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start token, end token and output stream offset of a queue's turn in each given round."""
        earlier, later = np.split(np.arange(len(self.totals))[:, None], [queue])
        chunks = np.array_split(
            rounds, len(rounds) * len(self.totals) // _CREDITS_PER_BATCH + 1
        )
        offsets = [
            self._served(earlier, chunk + 1).sum(axis=0)
            + self._served(later, chunk).sum(axis=0)
            for chunk in chunks
        ]
        return (
            self._served(queue, rounds),
            self._served(queue, rounds + 1),
            np.concatenate(offsets),
        )

    def _served(self, queue: int | np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted before each given round: its credit minus its deficit."""
        phase = np.searchsorted(self.first_rounds, rounds, side="right") - 1
        clock = (
            self.clocks[phase] + (rounds - self.first_rounds[phase]) * self.paces[phase]
        )
        served = np.minimum(
            self.head_starts[queue] + self.weights[queue] * clock, self.totals[queue]
        ).astype(np.int64)
        active_tier = self.phase_tiers[phase]
        queue_tier = self.tiers[queue]
        return np.where(
            active_tier == queue_tier,
            served,
            self.totals[queue] * (active_tier > queue_tier),
        )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token IDs into pieces assigned to sequences.

    ``weights`` sets the token proportions by ``source``; sources with a missing or zero weight are served last. By
    default, every sequence has the proportions of the whole input. At most ``MAX_SOURCES`` proportions are supported.
    Each piece has ``doc_id``, ``source``, ``copy``, ``start`` (in its document), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (in its sequence) and ``ids`` (little-endian unsigned 32-bit integers).

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Duplicate rows are packed
    separately and distinguished by the zero-based ``copy``. The result does not depend on the input partitioning.
    """
    if sequence_length < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError(
            "sequence_length must be positive, and no weight may be negative"
        )
    ship_package(docs.sparkSession)
    vocabulary = Vocabulary.load(tokenizer_path)
    id_type = vocabulary.id_type
    encoded_df = docs.select(
        "doc_id", "source", vocabulary.ids(text_or_empty(), end_id).alias("ids")
    )
    derived_columns = {
        "doc_tokens": (F.length("ids") / id_type.itemsize).cast("long"),
        "draw": xxhash64(lit(seed), "doc_id", "source", "ids"),
    }
    queued_df, totals = _assign_queues(
        stored(encoded_df.withColumns(derived_columns)),
        list(weights) if weights else None,
    )
    schedule = RoundRobinSchedule.of(
        totals, [*weights.values(), 0.0] if weights else totals, sequence_length
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch["ids"], _BYTES_PER_BATCH):
                for queue in batch["queue"][rows].unique().to_pylist():
                    queue_docs = batch[rows].filter(
                        pc.equal(batch["queue"][rows], queue)
                    )
                    yield _split_documents(
                        queue_docs, schedule, queue, sequence_length, id_type
                    )

    key_fields = queued_df.select("doc_id", "source").schema.toDDL()
    piece_fields = "copy int, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return _shuffle_queues(queued_df, totals).mapInArrow(
        split_batches, f"{key_fields}, {piece_fields}"
    )


def _assign_queues(
    encoded_df: DataFrame, sources: list[str | None] | None
) -> tuple[DataFrame, list[int]]:
    """Add ``queue``, the source's list index (unlisted sources share an extra queue), and count tokens per queue."""
    if sources is None:
        sizes_df = (
            encoded_df.groupBy("source")
            .agg(F.sum("doc_tokens").alias("total"))
            .orderBy(desc("total"), "source")
        )
        sources = [row.source for row in sizes_df.take(MAX_SOURCES + 1)]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"cannot keep the proportions of more than {MAX_SOURCES} sources; group them more coarsely"
        )
    lookup_df = create_small_dataframe(
        encoded_df.sparkSession, enumerate(sources), "queue int, named string"
    )
    joined_df = encoded_df.join(
        broadcast(lookup_df), col("source").eqNullSafe(col("named")), "left"
    )
    queued_df = joined_df.drop("named").fillna({"queue": len(sources)})
    totals = dict(queued_df.groupBy("queue").sum("doc_tokens").collect())
    return queued_df, [totals.get(queue, 0) for queue in range(len(sources) + 1)]


def _shuffle_queues(queued_df: DataFrame, totals: Sequence[int]) -> DataFrame:
    """Shuffle each queue and add each document's token offset within its queue (``ahead``)."""
    n_buckets = [min(total // STRETCH_TOKENS + 1, _MAX_RANGES) for total in totals]
    bucketed_df = queued_df.withColumn(
        "stretch", pmod("draw", constant_array(n_buckets, "array<int>")[col("queue")])
    )
    window = Window.partitionBy("queue", "stretch").orderBy("draw")
    numbered_df = bucketed_df.withColumn(
        "copy", row_number().over(window) - rank().over(window)
    )
    order_by = [xxhash64("draw", "copy")]
    offsets_df = add_prefix_sums(
        numbered_df, "queue", "stretch", order_by, {"ahead": col("doc_tokens")}
    )
    return offsets_df.select(
        "doc_id", "source", "copy", "doc_tokens", "queue", "ahead", "ids"
    )


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the inclusive ranges from ``first`` to ``last`` into parallel arrays of range indices and values."""
    counts = last - first + 1
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first + counts - np.cumsum(counts))[range_idx],
    )


def _split_documents(
    docs: pa.RecordBatch,
    schedule: RoundRobinSchedule,
    queue: int,
    sequence_length: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    """Split one queue's documents at turn and sequence boundaries."""
    doc_start = docs["ahead"].to_numpy()
    doc_end = doc_start + docs["doc_tokens"].to_numpy()
    row, rounds = schedule.rounds_serving(queue, doc_start, doc_end)
    turn_start, turn_end, stream_offset = schedule.turns(queue, rounds)

    # Convert offsets within the queue to offsets in the output token stream.
    shift = stream_offset - turn_start
    start, end = (
        np.maximum(turn_start, doc_start[row]) + shift,
        np.minimum(turn_end, doc_end[row]) + shift,
    )
    is_non_empty = start < end
    row, shift, start, end = (
        values[is_non_empty] for values in (row, shift, start, end)
    )
    turn, sequence_id = _expand_ranges(
        start // sequence_length, (end - 1) // sequence_length
    )
    start = np.maximum(start[turn], sequence_id * sequence_length)
    length = np.minimum(end[turn], (sequence_id + 1) * sequence_length) - start
    row = row[turn]

    ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype(ID_TYPE)
    byte_offsets = (np.append(0, np.cumsum(length)) * ID_TYPE.itemsize).astype(np.int32)
    return pa.record_batch(
        {name: docs[name].take(row) for name in ("doc_id", "source", "copy")}
        | {
            "start": start - shift[turn] - doc_start[row],
            "length": length,
            "doc_tokens": docs["doc_tokens"].take(row),
            "sequence_id": sequence_id,
            "offset": start % sequence_length,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(row),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``offsets`` (piece starts) and ``ids``.

    A short sequence is padded to ``sequence_length`` unless its own length is a power of two.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    padded = rpad(
        concatenated,
        sequence_length * ID_TYPE.itemsize,
        lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
