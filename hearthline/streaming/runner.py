"""Helpers for starting and stopping ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.session import default_settings, get_shuffle_partitions
from hearthline.sources.folders import get_or_create_folder_id

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"


@dataclass(frozen=True)
class Until:
    """Controls when a stream stops. By default, it stops once it has caught up with its source.

    With ``batches=0`` the stream never starts, so a job only reads the table maintained by another process.
    """

    batches: int | None = None
    seconds: float | None = None
    forever: bool = False


STOP_WHEN_CAUGHT_UP = Until()


class StreamCheckpoint:
    """A stream's checkpoint location. An existing checkpoint resumes; a new one starts from the beginning.

    Batch IDs restart from zero when a checkpoint is lost, so each checkpoint has a unique ``id`` that prevents
    its batch outputs from colliding with those of the previous checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.id = get_or_create_folder_id(spark, folder)
        self.checkpoint = f"{folder}/{self.id}"

    def batch_name(self, batch_id: int) -> str:
        return f"{self.id}/batch-{batch_id:09d}"


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    return {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark)),
        # Late data is never dropped, so state is unbounded. Use RocksDB to keep it on disk instead of the heap.
        "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter, position: StreamCheckpoint
) -> Iterator[StreamingQuery]:
    with default_settings(spark, _stream_settings(spark)):
        query = writer.option("checkpointLocation", position.checkpoint).start()
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    position: StreamCheckpoint,
    until: Until = STOP_WHEN_CAUGHT_UP,
    mode: str = "append",
) -> None:
    """Call ``apply_batch`` with each micro-batch and its batch ID, blocking until the stream stops.

    A batch interrupted by a crash is retried with the same ID, so ``apply_batch`` must be idempotent.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).foreachBatch(apply_batch)
    if until.batches is not None:
        for _ in range(until.batches):
            # Only the immediate first trigger fires with this interval, so the query can stop cleanly after one batch.
            with _managed_query(
                spark, writer.trigger(processingTime="100000 days"), position
            ) as query:
                while not query.awaitTermination(0.05) and not query.status[
                    "message"
                ].startswith("Waiting"):
                    continue
    else:
        wait_for_new_data = until.forever or until.seconds is not None
        with _managed_query(
            spark,
            writer if wait_for_new_data else writer.trigger(availableNow=True),
            position,
        ) as query:
            query.awaitTermination(until.seconds)
