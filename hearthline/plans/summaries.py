"""Approximate aggregations based on bounded-size sketches, with small, documented error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.times import utc_day, utc_week
from hearthline.operators.link_filter import save_link_filter, with_maybe_stored_flag
from hearthline.operators.messages import (
    get_accepted_deliveries,
    get_accepted_messages,
    count_distinct_messages,
)
from hearthline.operators.pages import extract_listing_cards
from hearthline.plans.inputs import (
    read_messages,
    read_search_pages,
    read_store,
    read_listing_facts,
)
from hearthline.schemas import MESSAGE_ID
from hearthline.sources.folders import resolve_job_folder, materialize, save_table

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
DISTINCT_SKETCH_BITS = 14
PRICE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a link's count is under 0.1% of the week's messages. A threshold halfway
# between 0.5% and 1% therefore reports every link above 1% and none below 0.5%.
HOT_LINK_COUNTERS = 4_096
HOT_LINK_SHARE = 0.0075


def seen_link_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a compact membership filter of stored links and flag crawled links that may already be stored."""
    path = f"{resolve_job_folder(spark, 'seen_link_filter', out_dir)}/link_filter"
    save_link_filter(read_store(spark, data_dir), path)
    cards = extract_listing_cards(read_search_pages(spark, data_dir)).dropna(
        subset="link"
    )
    return with_maybe_stored_flag(
        cards.groupBy("link").agg(F.count("*").alias("cards")), path
    )


def approx_distinct_links(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct listings on the topic per day, week and month from saved daily HyperLogLog sketches."""
    deliveries = get_accepted_deliveries(read_messages(spark, data_dir), ["link"])
    link_events = materialize(
        deliveries.select(utc_day(F.col("msg_time")).alias("day"), *MESSAGE_ID, "link")
    )
    # Sketches ignore duplicates and the exact count needs only bitmaps, so no messages are shuffled.
    sketches = link_events.groupBy("day").agg(
        F.hll_sketch_agg("link", DISTINCT_SKETCH_BITS).alias("sketch")
    )
    daily_stats = count_distinct_messages(link_events, ["day"]).join(sketches, "day")
    saved_stats = save_table(
        daily_stats,
        f"{resolve_job_folder(spark, 'approx_distinct_links', out_dir)}/daily_links",
    )
    starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = saved_stats.withColumns(starts).unpivot(
        ["messages", "sketch"], list(starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("messages").alias("messages"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("links"),
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate asking price percentiles for each area and for the whole market."""
    listings = read_listing_facts(spark, data_dir, "area", "price_gbp").dropna(
        subset="price_gbp"
    )
    exploded = listings.withColumn(
        "area", F.explode(F.array(F.coalesce("area", F.lit("unknown")), F.lit("all")))
    )
    prices = F.percentile_approx(
        "price_gbp", [percent / 100 for percent in PRICE_PERCENTILES], QUANTILE_ACCURACY
    )
    area_stats = exploded.groupBy("area").agg(
        F.count("*").alias("priced"), prices.alias("prices")
    )
    percentiles = F.explode(
        F.map_from_arrays(F.lit(list(PRICE_PERCENTILES)), "prices")
    ).alias("pct", "price_gbp")
    return area_stats.select("*", percentiles).select(
        "area", "pct", "priced", "price_gbp"
    )


def approx_hot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters on the topic: every link with at least 1% of a week's messages, and none below 0.5%."""
    top_k = F.lit(int(1 / HOT_LINK_SHARE) * 2)
    weekly_stats = (
        get_accepted_messages(read_messages(spark, data_dir), ["link"])
        .groupBy(utc_week(F.col("msg_time")).alias("week"))
        .agg(
            F.count("*").alias("week_messages"),
            F.call_function(
                "approx_top_k", F.col("link"), top_k, F.lit(HOT_LINK_COUNTERS)
            ).alias("frequent"),
        )
    )
    links = weekly_stats.select(
        "week", F.inline("frequent").alias("link", "messages"), "week_messages"
    )
    return links.where(F.col("messages") >= HOT_LINK_SHARE * F.col("week_messages"))
