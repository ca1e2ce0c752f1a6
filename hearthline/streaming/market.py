"""Market views maintained incrementally from the listing topic.

Results depend only on message order, not on arrival order or batch boundaries, so late messages correct
earlier results. Rows are pre-aggregated per link before the shuffle. Each batch writes only its changes and
never reads back a full table of links.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hearthline.functions.times import DAY_S, SECOND_US, micros_between, period_number
from hearthline.operators.enrich import delivery_facts, priced_deliveries
from hearthline.operators.messages import get_accepted_deliveries
from hearthline.operators.rows import cached
from hearthline.schemas import MESSAGE_ID, MESSAGE_ORDER
from hearthline.session import STATE_BUCKETS
from hearthline.sources.folders import (
    children,
    get_folder_stats,
    resolve_job_folder,
    make_folder,
    run_concurrently,
)
from hearthline.sources.tables import stream_table, table_path
from hearthline.streaming.copies import MESSAGE_DEDUP_KEY, run_incremental_aggregation
from hearthline.streaming.live_table import (
    MergedTable,
    upsert_streaming_aggregate,
    make_sum_merge,
)
from hearthline.streaming.runner import (
    STOP_WHEN_CAUGHT_UP,
    StreamCheckpoint,
    Until,
    run_stream,
)

WATCH_THRESHOLD_PERCENT = 95
SESSION_GAP_S = 14 * DAY_S

_DISTRICT_DDL = "district string, listings bigint, priced bigint, total_gbp bigint"
_TOPIC_BYTES_PER_BUCKET = 1 << 20


def stream_new_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Emit each listing that has never been in the store as soon as it appears on the topic.

    Stored links are streamed once into the per-link aggregation state, so batches do not need to query the store.
    """
    folder = resolve_job_folder(spark, "stream_new_listings", out_dir)
    messages, store = run_concurrently(
        spark,
        lambda: stream_table(spark, data_dir, "listing_messages", folder),
        lambda: stream_table(spark, data_dir, "stored_listings", folder, batches=1),
    )
    detail_columns = ["title", "address", "price"]
    stored_links = store.select("link", F.lit(True).alias("is_stored"))
    combined = get_accepted_deliveries(messages, ["link", *detail_columns]).unionByName(
        stored_links, allowMissingColumns=True
    )
    sort_key = F.when(F.col("is_stored").isNull(), F.struct(*MESSAGE_ORDER))
    first_message = F.min_by(
        F.struct(F.col("msg_time").alias("first_seen"), *detail_columns), sort_key
    ).alias("first")
    links = combined.groupBy("link").agg(
        first_message, F.max("is_stored").isNull().alias("is_new")
    )
    topic_links = links.dropna(subset="first").select("link", "first.*", "is_new")
    return (
        upsert_streaming_aggregate(topic_links, ["link"], folder, until)
        .where("is_new")
        .drop("is_new")
    )


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Maintain a watch list of listings whose asking price is at least 5% below their peak."""
    folder = resolve_job_folder(spark, "stream_price_drops", out_dir)
    price = F.col("price_gbp")
    time = F.col("msg_time")
    peak = F.col("peak_gbp")
    price_stats = (
        priced_deliveries(stream_table(spark, data_dir, "listing_messages", folder))
        .groupBy("link")
        .agg(
            F.max(price).alias("peak_gbp"),
            F.min_by(time, F.struct(-price, time)).alias("peak_at"),
            F.max_by(price, F.struct(*MESSAGE_ORDER)).alias("current_gbp"),
            F.max(time).alias("current_at"),
            F.min(price).alias("lowest_gbp"),
        )
    )

    def meets_drop_threshold(column: str) -> Column:
        return F.col(column) * 100 <= peak * WATCH_THRESHOLD_PERCENT

    # Links whose price recovers are upserted with watched=false. Links that never met the threshold can be skipped.
    candidates = price_stats.where(meets_drop_threshold("lowest_gbp")).withColumns(
        {
            "drop_ratio": (peak - F.col("current_gbp")) / peak,
            "watched": meets_drop_threshold("current_gbp"),
        }
    )
    return (
        upsert_streaming_aggregate(
            candidates.drop("lowest_gbp"), ["link"], folder, until
        )
        .where("watched")
        .drop("watched")
    )


def _aggregate_sessions_by_period(messages: DataFrame) -> DataFrame:
    """Pre-aggregate messages per link and period. Messages within one gap-length period always share a session."""
    periods = messages.groupBy(
        "link", period_number(F.col("msg_time"), SESSION_GAP_S).alias("period")
    ).agg(
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
        F.count("*").alias("messages"),
    )
    return periods.drop("period")


def merge_spells(spells: DataFrame) -> DataFrame:
    """Merge each link's sessions (``spells``) that overlap or are at most ``SESSION_GAP_S`` apart.

    The number of sessions a batch adds per link is bounded by its time span, regardless of message volume.
    """
    link_window = Window.partitionBy("link").orderBy("first_seen", "last_seen")
    previous_end = F.max("last_seen").over(
        link_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spells.withColumn(
        "starts",
        micros_between(previous_end, F.col("first_seen")) > SESSION_GAP_S * SECOND_US,
    )
    numbered = flagged.withColumn("number", F.count_if("starts").over(link_window))
    merged = numbered.groupBy("link", "number").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("messages").alias("messages"),
    )
    return merged.drop("number")


def stream_market_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Sessionize each listing's time on the market. A gap of over two weeks between messages starts a new session."""
    folder = resolve_job_folder(spark, "stream_market_spells", out_dir)
    deliveries = get_accepted_deliveries(
        stream_table(spark, data_dir, "listing_messages", folder), ["link"]
    )
    return run_incremental_aggregation(
        deliveries,
        MESSAGE_DEDUP_KEY,
        _aggregate_sessions_by_period,
        merge_spells,
        folder,
        until,
    )


def _compute_district_deltas(listings: DataFrame, buckets: int) -> DataFrame:
    """Compute each batch's deltas to the district totals, keeping the latest record per link in state.

    A built-in aggregation would emit a link's new record but not the one it replaces. A stateful function costs
    milliseconds per group regardless of size, so links are hashed into ``buckets`` groups that each hold a list.
    """
    order_columns = ["micros", *MESSAGE_ID]
    state_columns = ["link", *order_columns, "district", "priced", "total_gbp"]
    state_schema = listings.select(
        *[F.array(name).alias(name) for name in state_columns]
    ).schema

    def keep_latest_per_link(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate by link to reduce skew before the shuffle; stateful functions have no map-side combine."""
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in order_columns]
            )
            yield sorted_batch.filter(
                ~sorted_batch["link"].to_pandas().duplicated().to_numpy()
            )

    def update_bucket_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = {record[0]: record for record in zip(*(state.getOption or ()))}
        updates = {}
        for batch in batches:
            for record in zip(*(batch[name].tolist() for name in state_columns)):
                link = record[0]
                if record > (updates.get(link) or previous.get(link, ())):
                    updates[link] = record
        if updates:
            state.update(tuple(map(list, zip(*(previous | updates).values()))))
            signed_rows = [(1, *record[-3:]) for record in updates.values()]
            signed_rows += [
                (-1, *previous[link][-3:]) for link in updates if link in previous
            ]
            deltas = [
                (district, sign, sign * priced, sign * gbp)
                for sign, district, priced, gbp in signed_rows
            ]
            yield pd.DataFrame(
                deltas, columns=["district", "listings", "priced", "total_gbp"]
            )

    deduplicated = listings.mapInArrow(keep_latest_per_link, listings.schema)
    grouped = deduplicated.withColumn(
        "bucket", F.pmod(F.xxhash64("link"), F.lit(buckets))
    ).groupBy("bucket")
    return grouped.applyInPandasWithState(
        update_bucket_state,
        _DISTRICT_DDL,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _get_state_bucket_count(
    spark: SparkSession, topic_path: str, position: StreamCheckpoint
) -> int:
    """Return the bucket count, derived from the topic size on the first run and saved so links keep their bucket."""
    folder = f"{position.checkpoint}/buckets"
    if not children(spark, folder):
        size_based_count = (
            get_folder_stats(spark, topic_path)[1] // _TOPIC_BYTES_PER_BUCKET
        )
        make_folder(
            spark, f"{folder}/{max(STATE_BUCKETS.get(spark), size_based_count, 1)}"
        )
    return int(children(spark, folder)[0])


def stream_district_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: Until = STOP_WHEN_CAUGHT_UP,
) -> DataFrame:
    """Maintain the listing count and mean asking price per district, using only each listing's latest record.

    A newer message retracts its link's previous contribution to the totals and adds its own.
    """
    folder = resolve_job_folder(spark, "stream_district_prices", out_dir)
    facts = delivery_facts(
        stream_table(spark, data_dir, "listing_messages", folder),
        "district",
        "price_gbp",
    )
    listings = facts.select(
        "link",
        F.unix_micros("msg_time").alias("micros"),
        *MESSAGE_ID,
        F.coalesce("district", F.lit("unknown")).alias("district"),
        F.col("price_gbp").isNotNull().cast("bigint").alias("priced"),
        F.coalesce("price_gbp", F.lit(0)).alias("total_gbp"),
    )
    sum_by_district = make_sum_merge("district")
    district_totals = MergedTable(
        spark, f"{folder}/table", _DISTRICT_DDL, sum_by_district
    )

    def apply_deltas(deltas: DataFrame, batch_id: int) -> None:
        # A retried batch must still be evaluated to commit its state, even though the write is skipped.
        with cached(sum_by_district(deltas)) as batch_totals:
            district_totals.add(batch_totals, batch_id)

    checkpoint = StreamCheckpoint(spark, f"{folder}/position")
    buckets = _get_state_bucket_count(
        spark, table_path(data_dir, "listing_messages"), checkpoint
    )
    run_stream(
        _compute_district_deltas(listings, buckets), apply_deltas, checkpoint, until
    )
    return (
        district_totals.read()
        .where(F.col("listings") > 0)
        .withColumn("mean_gbp", F.try_divide("total_gbp", "priced"))
    )
