"""A Parquet table that keeps the latest row per key, supporting upserts without an external table format."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from foldwise import filesystem
from foldwise.operators.joins import fits_broadcast
from foldwise.operators.ordering import latest_rows
from foldwise.runtime import cached

MAX_PARTS = 16


class KeyedTable:
    """A merge-on-read table. Each merge writes new and updated rows as a part, committed by an empty marker file.

    Readers only see committed parts, so an interrupted merge has no effect. Parts are compacted once
    there are more than ``MAX_PARTS``. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: Sequence[str], version: str
    ):
        self.spark, self.folder = spark, folder
        self.key, self.version = list(key), version
        self._own_parts: set[str] = set()

    def parts(self) -> list[str]:
        """List the active committed parts: the latest full snapshot and all subsequent deltas."""
        commits = filesystem.list_directory(self.spark, f"{self.folder}/commits")
        return commits[
            max(
                (i for i, name in enumerate(commits) if name.endswith("-full")),
                default=0,
            ) :
        ]

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            raise LookupError(f"nothing has been merged into {self.folder} yet")
        df = self.spark.read.parquet(*map(self._path, parts))
        return df if len(parts) == 1 else latest_rows(df, self.key, self.version)

    def merge(self, rows: DataFrame) -> bool:
        """Upsert rows that have a new key or a higher version, and return whether any were written."""
        parts = self.parts()
        latest_df = latest_rows(rows, self.key, self.version)
        if not parts:
            return self._add_part(latest_df, parts, "full")
        should_upsert = col("_stored").isNull() | (col(self.version) > col("_stored"))
        with cached(latest_df):
            joined_df = latest_df.join(
                self.stored_versions(latest_df.select(*self.key)), self.key, "left"
            )
            changed = self._add_part(
                joined_df.filter(should_upsert).select(*rows.columns), parts, "changes"
            )
        if changed and len(parts) >= MAX_PARTS:
            self.compact()
        return changed

    def stored_versions(self, keys: DataFrame) -> DataFrame:
        """Return each key's current version as ``_stored``. Small key sets are broadcast to avoid shuffling the table."""
        df = self.spark.read.parquet(*map(self._path, self.parts()))
        matched_df = df.join(
            broadcast(keys) if fits_broadcast(keys) else keys, self.key, "left_semi"
        )
        return matched_df.groupBy(*self.key).agg(F.max(self.version).alias("_stored"))

    def compact(self) -> None:
        """Rewrite the table as one part. Replaced parts are retained for active readers until the next compaction."""
        parts = self.parts()
        stale_parts = self._own_parts.difference(parts)
        self._add_part(self.read(), parts, "full")
        for name in stale_parts:
            filesystem.remove_temp_dir(self.spark, f"{self.folder}/commits/{name}")
            filesystem.remove_temp_dir(self.spark, self._path(name))
        self._own_parts -= stale_parts

    def _path(self, part: str) -> str:
        return f"{self.folder}/parts/{part}"

    def _add_part(self, rows: DataFrame, parts: list[str], kind: str) -> bool:
        sequence_no = int(parts[-1].partition("-")[0]) + 1 if parts else 0
        name = f"{sequence_no:012d}-{uuid.uuid4().hex[:12]}-{kind}"
        rows.write.parquet(self._path(name))
        has_rows = (
            not self.spark.read.schema(rows.schema).parquet(self._path(name)).isEmpty()
        )
        if has_rows or kind == "full":
            filesystem.write_bytes(self.spark, f"{self.folder}/commits/{name}")
            self._own_parts.add(name)
        else:
            filesystem.remove_temp_dir(self.spark, self._path(name))
        return has_rows
