"""Merge-on-read tables used as streaming sinks. Each batch is appended without merging it with existing rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.rows import get_latest_per_key
from hearthline.sources.keyed_table import ChangeLog, KeyedTable
from hearthline.streaming.runner import (
    STOP_WHEN_CAUGHT_UP,
    StreamCheckpoint,
    Until,
    run_stream,
)


def _lost_checkpoint_error(path: str) -> ValueError:
    return ValueError(
        f"The stream of {path} has lost its position; start it in a new folder."
    )


class LiveTable:
    """A table with one row per key, taken from the latest batch that wrote it. Batch writes are idempotent."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.keys = list(keys)
        self._rows = KeyedTable(
            spark, path, f"{schema}, batch_id bigint", keys, ["batch_id"]
        )

    def _check_position(self, batch_id: int) -> None:
        if batch_id == 0 and not self._rows.log().where("batch_id > 0").isEmpty():
            raise _lost_checkpoint_error(self._rows.path)

    def write(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch's changed rows. Expects one row per key."""
        self._check_position(batch_id)
        if self._rows.needs_compaction():
            self._rows.compact(settled=F.col("batch_id") < batch_id)
        self._rows.append(
            updates.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def read(self) -> DataFrame:
        return self._rows.read().drop("batch_id")

    def before(self, batch_id: int, key_filter: Column) -> DataFrame:
        """Return the rows as they were before ``batch_id``, even on a retry. ``key_filter`` prunes the scan."""
        self._check_position(batch_id)
        log = self._rows.log().where((F.col("batch_id") < batch_id) & key_filter)
        return get_latest_per_key(log, self.keys, ["batch_id"]).drop("batch_id")


class MergedTable:
    """A table of per-batch partial aggregates, such as sums, combined on read. Batch writes are idempotent.

    ``merge`` must give the same result when some of its input is already merged, because compaction relies on this.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self._rows = ChangeLog(spark, path, schema)
        self._merge = merge

    def add(self, partial_aggregate: DataFrame, batch_id: int) -> None:
        if batch_id == 0 and self._rows.has_batch("batch-1"):
            raise _lost_checkpoint_error(self._rows.path)
        if self._rows.has_batch(f"batch-{batch_id}"):
            return
        if batch_id == 0 and not self._rows.log().isEmpty():
            raise _lost_checkpoint_error(self._rows.path)
        # Compact only committed batches, so a retry of the current batch can still be detected by name.
        if self._rows.needs_compaction():
            self._rows.rewrite(self.read())
        self._rows.append(partial_aggregate, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        return self._merge(self._rows.log())


def make_sum_merge(key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that groups by ``key`` and sums all other columns."""
    return lambda df: df.groupBy(key).agg(
        *[F.sum(name).alias(name) for name in df.columns if name != key]
    )


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    keys: Sequence[str],
    folder: str,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Run a streaming aggregation, upsert the groups updated by each batch, and return the resulting table."""
    spark = aggregate.sparkSession
    table = LiveTable(spark, f"{folder}/table", aggregate.schema.toDDL(), keys)
    run_stream(
        aggregate,
        table.write,
        StreamCheckpoint(spark, f"{folder}/position"),
        until,
        mode="update",
    )
    return table.read()
