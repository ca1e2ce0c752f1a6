"""Batch jobs that upsert into, republish, archive, profile and enrich the listing store."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.listings import listing_json, decode_message
from hearthline.functions.text import is_non_empty
from hearthline.operators.enrich import AMOUNTS, FEATURES
from hearthline.operators.messages import (
    get_accepted_deliveries,
    filter_valid_listings,
    decode_messages,
)
from hearthline.operators.pages import extract_listing_cards
from hearthline.operators.rows import get_latest_per_key
from hearthline.operators.snapshots import parse_snapshots, explode_records
from hearthline.plans.inputs import (
    read_messages,
    read_search_pages,
    read_store,
    read_listing_facts,
)
from hearthline.schemas import (
    LISTING_COLUMNS,
    MESSAGE_ID,
    MESSAGE_ORDER,
    TEXT_COLUMNS,
    VALUE_COLUMNS,
    listing_ddl,
)
from hearthline.sources.folders import (
    resolve_job_folder,
    materialize,
    save_table,
    run_concurrently,
    unique_suffix,
)
from hearthline.sources.keyed_table import KeyedTable
from hearthline.sources.listing_store import CatalogStore, derive_table_name
from hearthline.sources.tables import read_for_parsing, table_path
from hearthline.sources.topics import LISTING_TOPIC, FolderTopic, to_messages

ARCHIVE_CUTOFF = datetime(2024, 8, 1, tzinfo=UTC)


def merge_listings(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming listings into the stored listings by link, labelling each row with its merge ``action``."""
    old, new = F.col("old"), F.col("new")
    values = F.struct(*VALUE_COLUMNS)
    joined = stored.select("link", values.alias("old")).join(
        incoming.select("link", values.alias("new")), "link", "full"
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        "link", F.coalesce(new, old).alias("row"), action.alias("action")
    )
    return merged.select("link", "row.*", "action").select(*LISTING_COLUMNS, "action")


def listing_store_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the whole topic into the store in one batch, and return each row with its merge action.

    The listing columns are written to a new table, so the existing one stays readable throughout. A separate
    ``actions`` table records the merge action for each incoming link.
    """
    folder = resolve_job_folder(spark, "listing_store_merge", out_dir)
    decoded = decode_messages(read_messages(spark, data_dir))
    # Deduplicate in one pass, keeping the latest accepted message per link and one copy of each rejected message.
    is_rejected = F.col("reason").isNotNull()
    rejection = F.when(
        is_rejected, F.struct(*MESSAGE_ID, "msg_time", "reason", "msg_value")
    ).alias("refusal")
    deliveries = decoded.select(*LISTING_COLUMNS, *MESSAGE_ORDER, "reason", rejection)
    deduplicated = materialize(
        get_latest_per_key(deliveries, ["link", "refusal"], MESSAGE_ORDER)
    )
    merged = materialize(
        merge_listings(read_store(spark, data_dir), filter_valid_listings(deduplicated))
    )
    run_concurrently(
        spark,
        lambda: save_table(
            merged.drop("action"), table_path(folder, "stored_listings")
        ),
        lambda: save_table(
            merged.select("link", "action").where("action <> 'untouched'"),
            f"{folder}/actions",
        ),
        lambda: save_table(
            deduplicated.where(is_rejected).select("refusal.*"),
            f"{folder}/quarantine/messages",
        ),
    )
    return merged


def build_store_messages(listings: DataFrame) -> DataFrame:
    """Build one message per listing, keyed by link.

    Stored rows may be stale, so messages are timestamped at the Unix epoch and any crawl message takes precedence.
    The publish time is used as the partition, so a later republish supersedes an earlier one.
    """
    publish_time_us = F.unix_micros(F.current_timestamp())
    offset = F.shiftrightunsigned(F.xxhash64("link"), 1)
    return to_messages(
        listings,
        F.col("link"),
        listing_json(),
        F.timestamp_micros(F.lit(0)),
        publish_time_us,
        offset,
    )


def listing_store_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the whole store as JSON messages to bootstrap a new topic, then read them back and return them."""
    topic = FolderTopic(
        f"{resolve_job_folder(spark, 'listing_store_publish', out_dir)}/topics",
        LISTING_TOPIC,
    )
    topic.publish(
        build_store_messages(read_store(spark, data_dir)), f"store-{unique_suffix()}"
    )
    payload = decode_message(F.col("msg_value"))
    return topic.read(spark).select(
        decode_message(F.col("msg_key")).alias("link"),
        F.sort_array(F.json_object_keys(payload)).alias("message_keys"),
        payload.alias("message"),
    )


def _get_last_seen_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's ``last_seen`` timestamp across accepted messages, search pages and snapshots."""
    messages = get_accepted_deliveries(read_messages(spark, data_dir), ["link"]).select(
        "link", "msg_time"
    )
    fetches = read_search_pages(spark, data_dir)
    cards = extract_listing_cards(fetches).join(
        fetches.select("search_id", "fetched_at"), "search_id"
    )
    records = explode_records(
        parse_snapshots(read_for_parsing(spark, data_dir, "snapshot_files")), ["link"]
    )
    observations = messages.union(cards.select("link", "fetched_at")).union(
        records.select("link", "taken_at")
    )
    return observations.groupBy("link").agg(F.max("msg_time").alias("last_seen"))


def archive_stale(
    store: CatalogStore,
    archive: KeyedTable,
    last_seen_times: DataFrame,
    cutoff: datetime,
) -> None:
    """Move listings not seen since the cutoff from the store to the archive. No consumer may run concurrently.

    The archive write is idempotent and precedes the delete, so an interruption at any point causes no data loss.
    """
    is_stale = F.col("last_seen").isNull() | (F.col("last_seen") < F.lit(cutoff))
    stale = materialize(
        store.read().join(last_seen_times, "link", "left").where(is_stale)
    )
    if not stale.isEmpty():
        unarchived = stale.select("link", "last_seen").exceptAll(
            archive.log().select("link", "last_seen")
        )
        archive.append(stale.join(unarchived, "link", "left_semi"))
        store.remove(stale.select("link"))


def stale_listing_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive listings not seen since the cutoff, and return the union of the store and the archive."""
    folder = resolve_job_folder(spark, "stale_listing_archive", out_dir)
    store = CatalogStore(spark, f"{folder}/store", derive_table_name(spark, folder))
    archive = KeyedTable(
        spark,
        f"{folder}/archive",
        f"{listing_ddl()}, last_seen timestamp",
        ["link"],
        ["last_seen"],
    )
    store.seed(read_store(spark, data_dir))
    store.ensure()
    last_seen_times = materialize(_get_last_seen_times(spark, data_dir))
    archive_stale(store, archive, last_seen_times, cutoff)
    active = (
        store.read()
        .join(last_seen_times, "link", "left")
        .withColumn("held_in", F.lit("store"))
    )
    # An archived listing that a later message reinserted is reported as stored only.
    archived = (
        archive.read()
        .join(active, "link", "left_anti")
        .withColumn("held_in", F.lit("archive"))
    )
    return active.unionByName(archived).select(*LISTING_COLUMNS, "last_seen", "held_in")


def store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the store's text columns, distinguishing nulls (never received) from empty strings (not found)."""
    unpivoted = read_store(spark, data_dir).unpivot(
        [], list(TEXT_COLUMNS), "field", "value"
    )
    # Add a zero-count row per column so that every column is reported even when the store is empty.
    placeholder_rows = spark.range(1).select(
        F.explode(F.lit(list(TEXT_COLUMNS))), F.lit(None), F.lit(0)
    )
    value_counts = unpivoted.groupBy("field", "value").count().union(placeholder_rows)
    value, count = F.col("value"), F.col("count")
    is_populated = is_non_empty(value)
    return value_counts.groupBy("field").agg(
        F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_values"),
        F.sum(F.when(value == "", count).otherwise(0)).alias("empty_values"),
        F.sum(F.when(is_populated, count).otherwise(0)).alias("filled_values"),
        F.count_if(is_populated).alias("distinct_values"),
        F.min(F.when(is_populated, F.struct(-count, value)))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_populated, count).otherwise(0)).alias("top_count"),
        F.max(F.when(is_populated, F.length(value)).otherwise(0)).alias("max_chars"),
    )


def listing_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich listings with numeric fields: asking price, annual charges and lease length."""
    return read_listing_facts(spark, data_dir, *AMOUNTS)


def listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich listings with categorical features: district, type, room counts, tenure, energy grade and tax band."""
    return read_listing_facts(spark, data_dir, *FEATURES)
