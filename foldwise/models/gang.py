"""Barrier execution for fits with thousands of short passes: tasks in one stage keep their rows and exchange statistics.

Every Spark job has about a tenth of a second of overhead, and the built-in barrier ``allGather`` takes a full
second. Tasks therefore exchange statistics through files in the shared folder, which takes about a millisecond when
the folder is mounted on every machine. Spark launches the tasks together and aborts them all if one is lost.
"""

from __future__ import annotations

import io
import os
import pickle
import time
from collections.abc import Callable, Iterator
from typing import Any
from urllib.parse import urlparse

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import SparkSession

from foldwise.models.passes import Batch, PassRunner, map_batches
from foldwise.runtime import shared_folder, temporary_folder

# Communication is all-to-all, so with more tasks an exchange would cost more than a separate Spark job.
MAX_TASKS = 64
# Waking from sleep can take longer than a short pass, so tasks busy-wait briefly before polling with backoff.
_AWAKE_SECONDS, _LONGEST_PAUSE = 0.02, 0.05


class BarrierStageError(Exception):
    """Raised when a barrier task fails or its executor is lost. Spark does not retry the stage."""


class BarrierCommunicator:
    """Collective communication for one barrier task. All tasks must make the same calls in the same order."""

    def __init__(self, folder: str, rank: int, size: int):
        self.folder = folder
        self.rank = rank
        self.size = size
        self.turn = 0

    def scatter(self, values: np.ndarray, own: slice) -> np.ndarray:
        """Return this task's slice (``own``) of every task's ``values``, which must all have the same shape."""
        received = np.empty((self.size, *values[own].shape), values.dtype)
        for buffer, message_file in zip(
            received, self._trade(values.data), strict=True
        ):
            message_file.seek(own.start * values[0].nbytes)
            if message_file.readinto(buffer.reshape(-1)) != buffer.nbytes:
                raise OSError(f"{message_file.name} is cut short")
        return received

    def gather(self, value: Any) -> list:
        """Return every task's value, in rank order."""
        return [
            pickle.loads(message_file.readall())
            for message_file in self._trade(pickle.dumps(value))
        ]

    def _trade(self, content: bytes | memoryview) -> Iterator[io.FileIO]:
        """Publish ``content``, then yield each task's open message file for the same round, in rank order."""
        self.turn += 1
        with open(f"{self.folder}/draft-{self.rank}", "wb") as temp_file:
            temp_file.write(content)
        os.rename(temp_file.name, f"{self.folder}/{self.turn}-{self.rank}")
        for rank in range(self.size):
            with io.FileIO(
                self._when_posted(f"{self.folder}/{self.turn}-{rank}")
            ) as message_file:
                yield message_file
        # Every task has published in this round, so all have finished reading the previous round's files.
        if self.turn > 1:
            os.remove(f"{self.folder}/{self.turn - 1}-{self.rank}")

    def _when_posted(self, path: str) -> str:
        start_time = time.monotonic()
        while not os.access(path, os.F_OK):
            if (elapsed := time.monotonic() - start_time) < _AWAKE_SECONDS:
                os.sched_yield()
            else:
                time.sleep(min(elapsed / 16, _LONGEST_PAUSE))
                # A network file system may cache a negative lookup until the directory is listed.
                os.listdir(self.folder)
        return path


def _is_shared_folder_mounted(spark: SparkSession) -> bool:
    default_scheme = urlparse(
        spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    ).scheme
    return urlparse(shared_folder(spark), default_scheme).scheme == "file"


def can_use_barrier_mode(passes: PassRunner) -> bool:
    """Return whether all partitions can run at once, dynamic allocation is off, and the shared folder is mounted."""
    spark = passes.rows.sparkSession
    jvm_sc = spark._jsc.sc()
    n_slots = jvm_sc.maxNumConcurrentTasks(
        jvm_sc.resourceProfileManager().defaultResourceProfile()
    )
    uses_dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        passes.n_tasks <= min(n_slots, MAX_TASKS)
        and not uses_dynamic_allocation
        and _is_shared_folder_mounted(spark)
    )


def run(
    passes: PassRunner, work: Callable[[Iterator[Batch], BarrierCommunicator], Any]
) -> Any:
    """Run ``work`` on all partitions in a barrier stage and return the result, which must be the same in every task."""
    with temporary_folder(passes.rows.sparkSession, "gang") as folder_uri:
        folder = urlparse(folder_uri).path
        size = passes.n_tasks
        os.makedirs(folder)

        def run_partition(batches: Iterator[Batch]) -> list[tuple[int, Any]]:
            rank = TaskContext.get().partitionId()
            result = work(batches, BarrierCommunicator(folder, rank, size))
            return [] if rank else [(0, result)]

        try:
            (message,) = map_batches(
                passes.rows, run_partition, all_at_once=True
            ).collect()
        except Py4JJavaError as error:
            if "failed barrier" in str(error):
                raise BarrierStageError from error
            raise
    return pickle.loads(message.content)
