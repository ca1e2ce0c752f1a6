"""Merge-on-read upserts on plain Parquet: append changed rows and read the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from hearthline.operators.rows import get_latest_per_key
from hearthline.sources.folders import (
    children,
    exists,
    get_folder_stats,
    read_batches,
    unique_suffix,
    write_once,
)

COMPACT_ABOVE_BYTES = 1 << 30
COMPACTION_FILE_THRESHOLD = 20_000


@dataclass(frozen=True)
class ChangeLog:
    """A base snapshot plus change batches, so write cost depends on batch size rather than table size.

    A rewrite creates a new generation folder and keeps the old one for active readers. Only one writer may run at once.
    """

    spark: SparkSession
    path: str
    schema: str

    def _generation(self) -> int:
        """Return the latest generation with a committed base. Generation 0 does not require one."""
        for name in reversed(children(self.spark, self.path)):
            if "base" in children(self.spark, f"{self.path}/{name}"):
                return int(name.removeprefix("generation-"))
        return 0

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation-{generation:06d}"

    def location(self) -> str:
        """Return the folder of the current generation."""
        return self._folder(self._generation())

    def log(self) -> DataFrame:
        """Return all retained rows, including superseded ones."""
        return read_batches(self.spark, self.location(), self.schema)

    def seed(self, rows: DataFrame) -> None:
        """Write the table's initial rows without a shuffle. Does nothing if a base already exists."""
        write_once(rows, f"{self.location()}/base")

    def has_batch(self, batch_name: str) -> bool:
        """Return whether the batch has been appended since the last rewrite."""
        return exists(self.spark, f"{self.location()}/changes/{batch_name}")

    def append(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Append a batch of rows unchanged. Does nothing if a batch with this name already exists."""
        write_once(rows, f"{self.location()}/changes/{batch_name or unique_suffix()}")

    def needs_compaction(self) -> bool:
        """Return whether the changes have outgrown the base enough to amortize the cost of a rewrite."""
        location = self.location()
        base_files, base_bytes = get_folder_stats(self.spark, f"{location}/base")
        files, size = get_folder_stats(self.spark, f"{location}/changes")
        return size > max(base_bytes, COMPACT_ABOVE_BYTES) or files > max(
            base_files, COMPACTION_FILE_THRESHOLD
        )

    def rewrite(self, rows: DataFrame) -> None:
        """Replace all rows atomically."""
        write_once(rows, f"{self._folder(self._generation() + 1)}/base")


@dataclass(frozen=True)
class KeyedTable(ChangeLog):
    """A table with one current row per key: the latest by ``order``.

    The ordering columns are stored in each row, so a duplicate, late or replayed batch cannot overwrite a newer row.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def read(self) -> DataFrame:
        return get_latest_per_key(self.log(), self.keys, self.order)

    def upsert(self, rows: DataFrame, batch_name: str | None = None) -> None:
        """Append the batch's latest row per key, then compact the table if needed."""
        self.append(get_latest_per_key(rows, self.keys, self.order), batch_name)
        if self.needs_compaction():
            self.compact()

    def compact(self, settled: Column | None = None) -> None:
        """Drop superseded rows. If ``settled`` is given, deduplicate only matching rows and keep the rest unchanged."""
        if settled is None:
            self.rewrite(self.read())
        else:
            log = self.log()
            self.rewrite(
                get_latest_per_key(
                    log.where(settled), self.keys, self.order
                ).unionByName(log.where(~settled))
            )
