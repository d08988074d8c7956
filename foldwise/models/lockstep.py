"""Distributed training rows that keep state between passes, such as their margins or current tree nodes.

Learners use ``DistributedRows`` to aggregate over all rows and update their state. An aggregation's statistics
are split into slices, and each slice is merged and finalised by one task, so only final results are collected.
When barrier mode is available, the whole fit runs as one Spark job. Otherwise, or after a barrier stage loses an
executor, each aggregation runs as a separate job with a shuffle. Both modes produce the same results.
"""

from __future__ import annotations

import logging
import math
import os
import pickle
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import pairwise
from typing import Any, NamedTuple, Protocol, TypeVar
from urllib.parse import urlparse

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer

from foldwise import filesystem
from foldwise.models import gang
from foldwise.models.passes import Batch, PassRunner, map_batches
from foldwise.runtime import shared_folder, temporary_folder

logger = logging.getLogger(__name__)

# At most this many state updates need to be recomputed after an executor is lost.
MOVES_PER_CHECKPOINT = 12
# An aggregation is split into enough slices that each task merges about this many values.
SLICE_VALUES = 2**20

# A block of rows is an (immutable data, state) pair.
BlockLoader = Callable[[Batch], Iterable[tuple[Any, Any]]]
StateUpdate = Callable[[Any, Any], Any]
_Result = TypeVar("_Result")


class AggregationSpec(NamedTuple):
    """An aggregation into ``totals[item, channel, cell]``: sum for the first ``n_sums`` channels, max for the rest.

    ``add(totals, fixed, state)`` accumulates one block. ``answer(totals, items)`` finalises a slice of the items.

    With ``is_kept``, each task caches its partial totals. The next aggregation can then compute only
    ``n_measured`` items and derive the task's full totals with ``complete(cached, measured)``.
    """

    shape: tuple[int, int, int]
    n_sums: int
    add: Callable[..., None]
    answer: Callable[[np.ndarray, slice], Any]
    is_kept: bool = False
    n_measured: int | None = None
    complete: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None

    def blank(self, n_items: int) -> np.ndarray:
        totals = np.zeros((n_items, *self.shape[1:]))
        totals[:, self.n_sums :] = -np.inf
        return totals

    def measure(self, blocks: Iterable[tuple]) -> np.ndarray:
        totals = self.blank(self.n_measured or self.shape[0])
        for block in blocks:
            self.add(totals, *block)
        return totals

    def merge(self, partials: np.ndarray) -> np.ndarray:
        """Merge the partial aggregates stacked along the first axis of ``partials``."""
        return np.hstack(
            [
                partials[:, :, : self.n_sums].sum(axis=0),
                partials[:, :, self.n_sums :].max(axis=0),
            ]
        )

    def slices(self, n_slices: int) -> list[slice]:
        return [
            slice(*bounds)
            for bounds in pairwise(
                self.shape[0] * i // n_slices for i in range(n_slices + 1)
            )
        ]


class DistributedRows(Protocol):
    def ask(self, spec: AggregationSpec) -> list:
        """Run the aggregation and return one result per slice of items, in order."""

    def move(self, update: StateUpdate) -> None:
        """Replace each block's state with ``update(fixed, state)``."""


class _BarrierRows:
    """``DistributedRows`` implementation for a barrier task, which holds local blocks and aggregates with its peers."""

    def __init__(self, blocks: Iterable[tuple], comm: gang.BarrierCommunicator):
        self.blocks = list(blocks)
        self.mail = comm
        self.kept = None

    def ask(self, spec: AggregationSpec) -> list:
        items = spec.slices(self.mail.size)[self.mail.rank]
        totals = spec.measure(self.blocks)
        if spec.complete:
            totals = spec.complete(self.kept, totals)
        self.kept = totals if spec.is_kept else None
        slice_totals = spec.merge(self.mail.scatter(totals, items))
        results = self.mail.gather(
            spec.answer(slice_totals, items) if len(slice_totals) else None
        )
        return [result for result in results if result is not None]

    def move(self, update: StateUpdate) -> None:
        for i, (fixed, state) in enumerate(self.blocks):
            self.blocks[i] = fixed, update(fixed, state)


def _serialize_unbatched(blocks: RDD) -> RDD:
    """Serialise blocks individually so that RDDs can be zipped without a round trip through Python."""
    return blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def _cached(blocks: RDD) -> RDD:
    return _serialize_unbatched(blocks).persist(StorageLevel.MEMORY_AND_DISK)


class _RDDRows:
    """RDD-backed rows: immutable data is cached once, and reliable checkpoints truncate the cached state's lineage.

    This is the only place that stores rows in RDDs: a fit can run thousands of passes, and planning a DataFrame
    query for each would take longer than many of the passes themselves.
    """

    def __init__(self, passes: PassRunner, load: BlockLoader):
        self.spark = passes.rows.sparkSession
        self.n_tasks = passes.n_tasks
        shared_folder(self.spark)
        messages = map_batches(
            passes.rows,
            lambda batches: ((0, block) for batch in batches for block in load(batch)),
        )
        loaded = _cached(
            messages.rdd.map(lambda message: pickle.loads(message.content))
        )
        self.fixed = _cached(loaded.keys())
        self.states = [loaded, _cached(loaded.values())]
        self.steps: list[StateUpdate] = []
        self.checkpoints: list[RDD] = []
        self.kept: list[RDD] = []
        self.n_moves = 0

    def move(self, update: StateUpdate) -> None:
        self.steps.append(update)

    def ask(self, spec: AggregationSpec) -> list:
        target_slices = math.ceil(self.n_tasks * math.prod(spec.shape) / SLICE_VALUES)
        slices = spec.slices(min(target_slices, self.n_tasks, spec.shape[0]))

        def split_totals(totals: np.ndarray) -> Iterator[tuple[int, tuple]]:
            has_rows = (totals != spec.blank(1)).any(axis=(1, 2))
            for slice_idx, items in enumerate(slices):
                if (non_empty := has_rows[items]).any():
                    yield slice_idx, (non_empty, totals[items][non_empty])

        def reduce_slice(slice_idx: int, partials: Iterator[tuple]) -> list:
            totals = spec.blank(slices[slice_idx].stop - slices[slice_idx].start)
            for _, (non_empty, partial) in partials:
                totals[non_empty] = spec.merge(np.stack([totals[non_empty], partial]))
            return [spec.answer(totals, slices[slice_idx])]

        shuffled = (
            self._totals(spec).flatMap(split_totals).partitionBy(len(slices), int)
        )
        results = shuffled.mapPartitionsWithIndex(reduce_slice).collect()
        self._release(keep=1)
        # Totals derived with ``complete`` are recomputed from earlier states if lost, so they need older checkpoints.
        if not spec.complete:
            self._remove_checkpoints(keep=1)
        return results

    def _totals(self, spec: AggregationSpec) -> RDD:
        totals = self.fixed.zip(self._state()).mapPartitions(
            lambda blocks: [spec.measure(blocks)]
        )
        if spec.complete:
            totals = (
                self.kept[-1]
                .zip(_serialize_unbatched(totals))
                .map(lambda pair: spec.complete(*pair))
            )
        if spec.is_kept:
            self.kept.append(totals := _cached(totals))
        return totals

    def _state(self) -> RDD:
        updates, self.steps = self.steps, []
        if updates:
            blocks = self.fixed.zip(self.states[-1])
            updated = blocks.map(
                lambda block: reduce(
                    lambda state, update: update(block[0], state), updates, block[1]
                )
            )
            self.states.append(_cached(updated))
            self.n_moves += 1
            if self.n_moves % MOVES_PER_CHECKPOINT == 0:
                self.states[-1].checkpoint()
                self.checkpoints.append(self.states[-1])
        return self.states[-1]

    def _release(self, keep: int) -> None:
        for rdds in (self.states, self.kept):
            while len(rdds) > keep:
                rdds.pop(0).unpersist()

    def _remove_checkpoints(self, keep: int) -> None:
        while len(self.checkpoints) > keep:
            if checkpoint_path := self.checkpoints.pop(0).getCheckpointFile():
                filesystem.remove_temp_dir(self.spark, checkpoint_path)

    def close(self) -> None:
        self._release(keep=0)
        self._remove_checkpoints(keep=0)
        self.fixed.unpersist()


def _spill_blocks(blocks: list[tuple], spill_dir: str, rank: int) -> None:
    os.makedirs(spill_dir, exist_ok=True)
    with open(f"{spill_dir}/{rank}", "wb") as file:
        pickle.dump(blocks, file, pickle.HIGHEST_PROTOCOL)


def _restore_spilled_blocks(spill_dir: str, rank: int) -> list[tuple]:
    """Load spilled blocks and delete their file immediately, so that there are never two copies on disk."""
    with open(f"{spill_dir}/{rank}", "rb") as file:
        blocks = pickle.load(file)
    os.remove(file.name)
    return blocks


class LockstepRunner:
    """Context manager that runs the consecutive phases of one fit and releases their cached data on exit."""

    def __init__(self, passes: PassRunner):
        self.passes = passes
        self._job_rows: _RDDRows | None = None
        self._kept_in: str | None = None
        self._folders = ExitStack()

    def __enter__(self) -> LockstepRunner:
        return self

    def __exit__(self, *_) -> None:
        self._folders.close()
        if self._job_rows:
            self._job_rows.close()

    def run(
        self,
        load: BlockLoader,
        fit: Callable[[DistributedRows], _Result],
        keep_rows: bool = False,
    ) -> _Result:
        """Run ``fit`` and return its result, which must depend only on the aggregation results it receives.

        ``load`` must rebuild the rows as the previous phase left them; it is called when that state is unavailable.
        With ``keep_rows``, barrier tasks spill their rows to the shared folder for the next phase.
        """
        if not self._job_rows and gang.can_use_barrier_mode(self.passes):
            try:
                return self._run_gang(load, fit, keep_rows)
            except gang.BarrierStageError:
                logger.warning(
                    "a task was lost; going on with one job per pass", exc_info=True
                )
        self._job_rows = self._job_rows or _RDDRows(self.passes, load)
        return fit(self._job_rows)

    def _run_gang(
        self,
        load: BlockLoader,
        fit: Callable[[DistributedRows], _Result],
        keep_rows: bool,
    ) -> _Result:
        restore_dir = self._kept_in
        spill_dir = self._new_folder() if keep_rows else None

        def run_task(
            batches: Iterator[Batch], comm: gang.BarrierCommunicator
        ) -> _Result:
            if restore_dir:
                # Spark reuses a Python worker only if it has read all its input.
                deque(batches, maxlen=0)
                rows = _BarrierRows(
                    _restore_spilled_blocks(restore_dir, comm.rank), comm
                )
            else:
                rows = _BarrierRows(
                    (block for batch in batches for block in load(batch)), comm
                )
            result = fit(rows)
            if spill_dir:
                _spill_blocks(rows.blocks, spill_dir, comm.rank)
            return result

        self._kept_in = spill_dir
        return gang.run(self.passes, run_task)

    def _new_folder(self) -> str:
        return urlparse(
            self._folders.enter_context(
                temporary_folder(self.passes.rows.sparkSession, "kept-rows")
            )
        ).path
