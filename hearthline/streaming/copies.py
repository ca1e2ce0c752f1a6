"""Streaming deduplication that handles arbitrarily late duplicates and heavily skewed keys.

Spark's ``dropDuplicates`` would shuffle every duplicate and keep a state entry per row indefinitely. Instead, each
batch is first aggregated, which combines duplicates before the shuffle. IDs are dense, so seen IDs are stored in
64-bit bitmaps. Duplicates share a timestamp, so bitmaps are keyed by day and a batch reads only the days it contains.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.times import DAY_S, period_number
from hearthline.operators.messages import get_bitmap_position
from hearthline.operators.rows import cached
from hearthline.sources.folders import run_concurrently
from hearthline.streaming.live_table import LiveTable, MergedTable
from hearthline.streaming.runner import (
    STOP_WHEN_CAUGHT_UP,
    StreamCheckpoint,
    Until,
    run_stream,
)

_BITMAP_WORD_KEYS = ["_day", "_series", "_word"]


class DedupKey(NamedTuple):
    """Deduplication key columns: a timestamp and a sequence ``number``, optionally scoped to a ``series``."""

    time: str
    number: str
    series: str | None = None


MESSAGE_DEDUP_KEY = DedupKey("msg_time", "msg_offset", series="msg_partition")


def run_deduplicated_stream(
    stream: DataFrame,
    dedup_key: DedupKey,
    apply_batch: Callable[[DataFrame, int], None],
    folder: str,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> None:
    """Run a stream like ``run_stream``, passing only the first occurrence of each row to ``apply_batch``."""
    spark = stream.sparkSession
    bitmap_table = LiveTable(
        spark,
        f"{folder}/seen",
        "_day bigint, _series bigint, _word bigint, _seen bigint",
        _BITMAP_WORD_KEYS,
    )
    day = period_number(F.col(dedup_key.time), DAY_S).cast("bigint")
    series = (F.col(dedup_key.series) if dedup_key.series else F.lit(0)).cast("bigint")
    word_index, bit_mask = get_bitmap_position(dedup_key.number)

    def process_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            batch_df.distinct().withColumns(
                dict(zip(_BITMAP_WORD_KEYS, (day, series, word_index)))
            )
        ) as distinct_rows:
            days = distinct_rows.agg(F.collect_set("_day")).first()[0]
            previous_bitmaps = bitmap_table.before(batch_id, F.col("_day").isin(days))
            new_rows = (
                distinct_rows.join(previous_bitmaps, _BITMAP_WORD_KEYS, "left")
                .fillna({"_seen": 0})
                .where(F.col("_seen").bitwiseAND(bit_mask) == 0)
            )
            updated_bitmaps = new_rows.groupBy(*_BITMAP_WORD_KEYS).agg(
                F.bit_or(F.col("_seen").bitwiseOR(bit_mask)).alias("_seen")
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: bitmap_table.write(updated_bitmaps, batch_id),
                lambda: apply_batch(new_rows.select(*batch_df.columns), batch_id),
            )

    run_stream(
        stream, process_new_rows, StreamCheckpoint(spark, f"{folder}/position"), until
    )


def run_incremental_aggregation(
    stream: DataFrame,
    dedup_key: DedupKey,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    folder: str,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Append a partial aggregate of each deduplicated batch to a ``MergedTable`` and return the merged result."""
    table = MergedTable(
        stream.sparkSession,
        f"{folder}/table",
        aggregate_batch(stream).schema.toNullable().toDDL(),
        merge,
    )
    run_deduplicated_stream(
        stream,
        dedup_key,
        lambda batch_df, batch_id: table.add(aggregate_batch(batch_df), batch_id),
        folder,
        until,
    )
    return table.read()
