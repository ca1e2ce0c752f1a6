"""Streaming jobs that flatten profile responses into user records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.json_text import json_members
from hearthline.operators.rows import cached, with_struct_fields
from hearthline.operators.users import (
    validate_responses,
    flatten_users,
    get_latest_profiles,
    merge_profiles,
    get_skipped_responses,
    to_user_json,
)
from hearthline.schemas import USER_COLUMNS
from hearthline.sources.folders import resolve_job_folder, run_concurrently, write_once
from hearthline.sources.tables import stream_table
from hearthline.sources.topics import USER_TOPIC, FolderTopic, Topic, to_messages
from hearthline.streaming.copies import (
    DedupKey,
    run_incremental_aggregation,
    run_deduplicated_stream,
)
from hearthline.streaming.runner import STOP_WHEN_CAUGHT_UP, StreamCheckpoint, Until

_REQUEST_DEDUP_KEY = DedupKey("requested_at", "request_id")


def build_user_messages(users: DataFrame) -> DataFrame:
    """Build one message per ``flatten_users`` row, using the request ID as its key and sequence number."""
    request_id = F.col("request_id")
    return to_messages(
        users,
        request_id,
        to_user_json(),
        F.col("requested_at"),
        F.col("feed_run_id"),
        request_id,
    )


def feed_users(
    responses_df: DataFrame,
    topic: Topic,
    folder: str,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> None:
    """Publish valid responses as user messages and quarantine the rest. Reuse ``folder`` to resume from its checkpoint."""
    checkpoint = StreamCheckpoint(responses_df.sparkSession, f"{folder}/position")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = checkpoint.batch_name(batch_id)
        with cached(validate_responses(batch_df)) as validated_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: topic.publish(
                    build_user_messages(flatten_users(validated_df)), batch_name
                ),
                lambda: write_once(
                    get_skipped_responses(validated_df),
                    f"{folder}/quarantine/responses/{batch_name}",
                ),
            )

    run_deduplicated_stream(
        responses_df, _REQUEST_DEDUP_KEY, process_batch, folder, until
    )


def user_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Flatten and publish the first result of each response in a polling run, then return the published users."""
    folder = resolve_job_folder(spark, "user_feed", out_dir)
    topic = FolderTopic(f"{folder}/topics", USER_TOPIC)
    feed_users(
        stream_table(spark, data_dir, "user_responses", folder), topic, folder, until
    )
    users_df = with_struct_fields(
        topic.read(spark), json_members(F.col("msg_value").cast("string"), USER_COLUMNS)
    )
    return users_df.select(
        F.col("msg_key").cast("string").cast("bigint").alias("request_id"),
        *USER_COLUMNS,
    )


def user_directory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Maintain a table with the latest profile for each username."""
    folder = resolve_job_folder(spark, "user_directory", out_dir)
    responses_df = stream_table(spark, data_dir, "user_responses", folder)

    def get_batch_profiles(batch_df: DataFrame) -> DataFrame:
        return get_latest_profiles(flatten_users(validate_responses(batch_df)))

    return run_incremental_aggregation(
        responses_df,
        _REQUEST_DEDUP_KEY,
        get_batch_profiles,
        merge_profiles,
        folder,
        until,
    ).drop("request_id")
