"""Streaming health metrics for the listing topic and the model service.

These tables accept arbitrarily late data, so they use no watermark. Rows are reduced to a few numeric values
before the shuffle, and each batch writes only the groups it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.text import is_non_empty
from hearthline.functions.times import SECOND_US, micros_between, utc_hour
from hearthline.operators.messages import decode_messages
from hearthline.schemas import MESSAGE_ORDER
from hearthline.sources.folders import resolve_job_folder, run_concurrently
from hearthline.sources.model_service import HTTP_OK
from hearthline.sources.tables import stream_table
from hearthline.streaming.copies import (
    MESSAGE_DEDUP_KEY,
    DedupKey,
    run_incremental_aggregation,
)
from hearthline.streaming.live_table import upsert_streaming_aggregate, make_sum_merge
from hearthline.streaming.runner import STOP_WHEN_CAUGHT_UP, Until

MAX_REPLY_DELAY_S = 60
ALERT_MIN_ATTEMPTS = 20

_ATTEMPT_DEDUP_KEY = DedupKey("sent_at", "detail_id", series="attempt")


def stream_ingest_hourly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Compute hourly ingestion metrics: messages, rejections, records without a price and payload bytes."""
    folder = resolve_job_folder(spark, "stream_ingest_hourly", out_dir)
    is_accepted = F.col("reason").isNull()
    deliveries = decode_messages(
        stream_table(spark, data_dir, "listing_messages", folder), ["price"]
    ).select(
        *MESSAGE_ORDER,
        is_accepted.alias("accepted"),
        (is_accepted & ~is_non_empty(F.col("price"))).alias("without_price"),
        F.coalesce(F.octet_length("msg_value"), F.lit(0)).alias("value_bytes"),
    )

    def count_by_hour(messages: DataFrame) -> DataFrame:
        return messages.groupBy(utc_hour(F.col("msg_time")).alias("hour_start")).agg(
            F.count("*").alias("messages"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("refused"),
            F.count_if("without_price").alias("without_price"),
            F.sum("value_bytes").alias("value_bytes"),
        )

    return run_incremental_aggregation(
        deliveries,
        MESSAGE_DEDUP_KEY,
        count_by_hour,
        make_sum_merge("hour_start"),
        folder,
        until,
    )


def stream_model_error_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Flag one-hour sliding windows with at least ``ALERT_MIN_ATTEMPTS`` model requests, of which half or more fail."""
    folder = resolve_job_folder(spark, "stream_model_error_rate", out_dir)
    replies = stream_table(spark, data_dir, "model_replies", folder).select(
        *_ATTEMPT_DEDUP_KEY, "http_status"
    )

    def count_by_window(df: DataFrame) -> DataFrame:
        return df.groupBy(
            F.window("sent_at", "1 hour", "15 minutes")["start"].alias("window_start")
        ).agg(
            F.count("*").alias("attempts"),
            F.count_if(~F.col("http_status").eqNullSafe(HTTP_OK)).alias("errors"),
        )

    counts = run_incremental_aggregation(
        replies,
        _ATTEMPT_DEDUP_KEY,
        count_by_window,
        make_sum_merge("window_start"),
        folder,
        until,
    )
    attempts = F.col("attempts")
    errors = F.col("errors")
    should_alert = (attempts >= ALERT_MIN_ATTEMPTS) & (errors * 2 >= attempts)
    return counts.withColumns({"error_rate": errors / attempts, "alert": should_alert})


def stream_page_reply_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Join fetched pages to model replies and flag pages with no successful reply within a minute.

    A stream-stream outer join would keep all rows from both sides in state and delay unmatched pages until the
    watermark passes. Instead, both feed one aggregate per page, which is written immediately and updated by late data.
    """
    folder = resolve_job_folder(spark, "stream_page_reply_join", out_dir)
    fetches, attempts = run_concurrently(
        spark,
        lambda: stream_table(spark, data_dir, "detail_pages", folder),
        lambda: stream_table(spark, data_dir, "model_replies", folder),
    )
    pages = fetches.where(F.col("html").isNotNull()).select(
        "detail_id", "url", "fetched_at"
    )
    successful_attempts = attempts.where(F.col("http_status") == HTTP_OK)
    replies = successful_attempts.select(
        "detail_id", F.struct("sent_at", "attempt").alias("reply")
    )
    page_replies = (
        pages.unionByName(replies, allowMissingColumns=True)
        .groupBy("detail_id")
        .agg(
            *[F.max(name).alias(name) for name in ("url", "fetched_at")],
            F.collect_set("reply").alias("replies"),
        )
    )
    on_time_replies = F.filter(
        "replies",
        lambda reply: micros_between(F.col("fetched_at"), reply["sent_at"]).between(
            0, MAX_REPLY_DELAY_S * SECOND_US
        ),
    )
    with_first_reply = page_replies.dropna(subset="fetched_at").withColumn(
        "first", F.array_min(on_time_replies)
    )
    is_on_time = F.col("first").isNotNull().alias("in_time")
    result = with_first_reply.select(
        *pages.columns, "first.attempt", "first.sent_at", is_on_time
    )
    return upsert_streaming_aggregate(result, ["detail_id"], folder, until)
