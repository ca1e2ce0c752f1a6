"""Batch jobs that decode and audit the listing topic and quarantine rejected messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.json_text import (
    is_json_object,
    json_entries,
    json_skeleton,
    json_type,
)
from hearthline.functions.times import micros_between, utc_week
from hearthline.operators.messages import (
    count_distinct_messages,
    decode_messages,
    get_rejected_messages,
)
from hearthline.operators.ordered import SlicedWindow, max_before, lag_row
from hearthline.operators.rows import with_computed_columns
from hearthline.plans.inputs import read_messages
from hearthline.schemas import LISTING_COLUMNS, MESSAGE_ID
from hearthline.sources.folders import resolve_job_folder, materialize, save_table
from hearthline.sources.tables import read_table


def listing_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages and decode them into listing columns without failing on malformed payloads."""
    messages = read_table(spark, data_dir, "listing_messages").select(
        *MESSAGE_ID, "msg_time", "msg_value"
    )
    return decode_messages(messages.distinct()).select(
        *MESSAGE_ID, "msg_time", *LISTING_COLUMNS
    )


def listing_message_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages rejected by the store, with their rejection reason and raw payload."""
    rejected = get_rejected_messages(
        decode_messages(read_messages(spark, data_dir), ["link"])
    )
    return save_table(
        rejected,
        f"{resolve_job_folder(spark, 'listing_message_rejects', out_dir)}/quarantine/messages",
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the topic each week, and whether they match the schema."""
    payload = F.col("msg_value").cast("string")
    skeletons = with_computed_columns(
        read_messages(spark, data_dir),
        week=utc_week(F.col("msg_time")),
        skeleton=F.when(is_json_object(payload), json_skeleton(payload)),
    )
    # Most messages share the same keys and types, so pre-aggregate by JSON skeleton before exploding.
    skeleton_counts = materialize(
        count_distinct_messages(
            skeletons.dropna(subset="skeleton"), ["week", "skeleton"]
        )
    )
    keys = F.col("members.key")
    deduplicated_members = F.filter(
        "members",
        lambda member, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), member["key"]
        ),
    )
    field_counts = (
        with_computed_columns(skeleton_counts, members=json_entries(F.col("skeleton")))
        .select("week", "messages", F.inline(deduplicated_members))
        .groupBy(
            "week",
            F.col("key").alias("field"),
            json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.sum("messages").alias("messages"))
    )
    weekly_totals = skeleton_counts.groupBy("week").agg(
        F.sum("messages").alias("objects")
    )
    field = F.col("field")
    actual_type = F.col("json_type")
    expected_type = F.when(field == "pictures", "array").otherwise("string")
    matches_schema = field.isin(*LISTING_COLUMNS) & (
        (actual_type == "null") | (actual_type == expected_type)
    )
    return field_counts.join(weekly_totals, "week").select(
        *field_counts.columns,
        (F.col("messages") / F.col("objects")).alias("share"),
        matches_schema.alias("expected"),
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each topic partition for redeliveries, missing offsets and late messages."""
    messages = (
        read_table(spark, data_dir, "listing_messages")
        .groupBy(*MESSAGE_ID, "msg_time")
        .count()
    )
    offset_window = SlicedWindow.fit(messages, ["msg_partition"], ["msg_offset"])
    windowed = offset_window.scan(
        messages, before=lag_row("msg_offset"), latest_before=max_before("msg_time")
    )
    lateness_us = micros_between(F.col("msg_time"), F.col("latest_before"))
    return windowed.groupBy("msg_partition").agg(
        F.sum("count").alias("deliveries"),
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        (F.max("msg_offset") - F.min("msg_offset") - (F.count("*") - 1)).alias(
            "missing_offsets"
        ),
        F.count_if(F.col("before.msg_offset") + 1 < F.col("msg_offset")).alias("gaps"),
        F.count_if(lateness_us > 0).alias("late_messages"),
        F.greatest(F.max(lateness_us), F.lit(0)).alias("max_late_us"),
    )
