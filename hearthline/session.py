"""Spark session configuration. The library runs in any session; ``build_session`` creates one tuned for it."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS_LOCK = threading.RLock()
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class Threshold(NamedTuple):
    """A configurable size at which an operator switches execution strategy. Does not affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key that one task processes in a window or join before the skewed key is split.
SLICE_ROWS = Threshold("spark.hearthline.sliceRows", 50_000)
# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = Threshold("spark.hearthline.broadcastRows", 1_000_000)
# Maximum distinct values for computing exact quantiles without building a histogram first.
DIRECT_QUANTILE_VALUES = Threshold("spark.hearthline.directQuantileValues", 200_000)
# Edge count at which graph contraction stops and a single task merges the remaining components.
LOCAL_FINISH_EDGES = Threshold("spark.hearthline.finishEdges", 50_000)
# Minimum number of buckets that a new stream uses for links whose state is processed in Python.
STATE_BUCKETS = Threshold("spark.hearthline.stateBuckets", 4_096)

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Compressed markup and JSON are expensive to process per byte, so even small inputs benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every Column slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat plans that generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("hearthline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot coalesce. Defaults to the core count in local mode."""
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. Large text columns fill several off-heap buffers of that size per core, and
    workers retain them. The setting must persist after this call because DataFrames are evaluated lazily.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_KEY, 4 << 20)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session for the duration of a ``with`` block."""
    with _DEFAULTS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
