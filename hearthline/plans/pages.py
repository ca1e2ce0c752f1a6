"""Batch jobs that extract content from stored pages and report on crawl health."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import urls
from hearthline.functions.times import SECOND_US, micros_between, utc_day
from hearthline.operators import pages
from hearthline.operators.crawl import (
    CARD_ID,
    card_fetches,
    build_frontier,
    trace_runs,
    trace_search_pages,
)
from hearthline.plans.inputs import read_crawl, read_detail_pages, read_search_pages
from hearthline.sources.tables import read_table

DRIFT_BASELINE_DAYS = 7


def search_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the search URLs to fetch: the first pages of every location, newest listings first."""
    return build_frontier(read_table(spark, data_dir, "search_locations"))


def search_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's planned search pages to the stored fetches and detect the end of pagination."""
    return trace_search_pages(read_crawl(spark, data_dir)).drop("cards", "ended")


def search_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract listing cards with title, address and link from every stored search page."""
    cards = pages.extract_listing_cards(read_search_pages(spark, data_dir))
    return cards.select(
        "search_id",
        "card_pos",
        "run_id",
        "page_num",
        "title",
        "address",
        "link",
        "complete",
    )


def detail_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored HTML and fetch status of every detail URL linked from a run's cards."""
    detail_urls = card_fetches(read_crawl(spark, data_dir))
    # Join the HTML last so it is shuffled at most once. Including run_id in the join key avoids skew from unfetched URLs.
    joined = detail_urls.join(
        read_table(spark, data_dir, "detail_pages").drop("url"),
        ["run_id", "detail_id"],
        "left",
    )
    status = (
        F.when(F.col("detail_id").isNull(), "missing")
        .when(F.col("html").isNull(), "failed")
        .otherwise("loaded")
    )
    return joined.select(
        *detail_urls.columns, "fetched_at", status.alias("status"), "html"
    )


def gallery_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the image sources in each page's gallery and flag the large WebP pictures retained for the listing."""
    return pages.extract_image_sources(read_detail_pages(spark, data_dir)).select(
        "detail_id",
        "source_pos",
        urls.mime_subtype(F.col("type")).alias("subtype"),
        urls.first_srcset_url(F.col("srcset")).alias("picture_url"),
        urls.is_supported_picture(F.struct("type", "srcset")).alias("kept"),
    )


def detail_page_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pictures and floor plan from every detail page, with an error reason for invalid pages."""
    return pages.extract_page_media(read_detail_pages(spark, data_dir))


def details_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the details block from each detail page, as HTML and as plain text fragments."""
    return pages.extract_details_blocks(read_detail_pages(spark, data_dir))


def card_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card as sent, failed, or skipped because of an earlier failure on its page."""
    cards = trace_runs(read_crawl(spark, data_dir), with_pictures=False).dropna(
        subset="card_pos"
    )
    return cards.select(*CARD_ID, "link", "detail_id", "error", "fate")


def _is_sent(answered: bool) -> Column:
    return (F.col("fate") == "sent") & (F.col("outcome").eqNullSafe("ok") == answered)


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the links to recrawl because their latest run did not produce a complete record."""
    crawl = read_crawl(spark, data_dir)
    cards = trace_runs(crawl, with_pictures=False).dropna(subset="link")
    reason = F.coalesce(
        "error", F.when(F.col("fate") == "skipped", "skipped").otherwise("no_answer")
    )
    attempts = cards.groupBy("run_id", "link").agg(
        F.bool_or(_is_sent(answered=True)).alias("succeeded"),
        F.min_by(reason, F.struct("page_num", "card_pos")).alias("reason"),
    )
    link_stats = (
        attempts.join(crawl.runs, "run_id")
        .groupBy("link")
        .agg(
            F.max_by(
                F.struct("run_id", "reason", "succeeded"),
                F.struct("started_at", "run_id"),
            ).alias("latest"),
            F.count_if(~F.col("succeeded")).alias("failed_runs"),
            F.max(F.when(F.col("succeeded"), F.col("started_at"))).alias(
                "last_success_at"
            ),
        )
    )
    queue = link_stats.where(~F.col("latest.succeeded"))
    return queue.select(
        "link", "latest.run_id", "latest.reason", "failed_runs", "last_success_at"
    )


def crawl_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's duration, page counts and card counts by outcome."""
    crawl = read_crawl(spark, data_dir)
    is_first_row_of_page = F.coalesce("card_pos", F.lit(1)) == 1
    counts = (
        trace_runs(crawl, with_pictures=False)
        .groupBy("run_id")
        .agg(
            F.count_if(is_first_row_of_page & F.col("used")).alias("pages_used"),
            F.count_if(F.col("status") == "failed").alias("pages_failed"),
            F.count("card_pos").alias("cards"),
            *[
                F.count_if(F.col("fate") == outcome).alias(outcome)
                for outcome in ("sent", "failed", "skipped")
            ],
            F.count_if(_is_sent(answered=False)).alias("without_attributes"),
        )
    )
    duration = micros_between(F.col("started_at"), F.col("finished_at")) / SECOND_US
    runs = crawl.runs.join(
        read_table(spark, data_dir, "search_locations"), "location_id", "left"
    )
    return runs.select("run_id", "place_name", duration.alias("duration_s")).join(
        counts, "run_id"
    )


def _count_daily_selector_hits(parsed_pages: DataFrame, **found: Column) -> DataFrame:
    """Count evaluated and matched pages per day and selector. A null flag means the selector was not evaluated."""
    flags = parsed_pages.select(
        utc_day(F.col("fetched_at")).alias("day"),
        *[hit.alias(name) for name, hit in found.items()],
    )
    evaluated = flags.unpivot("day", list(found), "selector", "hit").where(
        F.col("hit").isNotNull()
    )
    return evaluated.groupBy("day", "selector").agg(
        F.count("*").alias("tried"), F.count_if("hit").alias("found")
    )


def selector_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site redesigns: alert when a selector's daily match rate falls below 90% of its prior 7-day rate."""
    search_pages = read_search_pages(spark, data_dir).select("fetched_at", "html")
    detail_pages = read_detail_pages(spark, data_dir).select("fetched_at", "html")
    nested_selectors = ("gallery", "block", "thumbnail")
    search_hits = _count_daily_selector_hits(
        pages.scan_search_pages(search_pages, ["has_container", "cards"]),
        container=F.col("has_container"),
        card=F.array_size("cards") > 0,
    )
    detail_hits = _count_daily_selector_hits(
        pages.scan_detail_pages(
            detail_pages,
            ["has_root", *(f"has_{selector}" for selector in nested_selectors)],
        ),
        root=F.col("has_root"),
        **{
            selector: F.when(F.col("has_root"), F.col(f"has_{selector}"))
            for selector in nested_selectors
        },
    )
    baseline_window = (
        Window.partitionBy("selector")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-DRIFT_BASELINE_DAYS, -1)
    )
    prior_matches = F.sum("found").over(baseline_window)
    prior_attempts = F.sum("tried").over(baseline_window)
    matches = F.col("found").cast("decimal(19,0)")
    attempts = F.col("tried").cast("decimal(19,0)")
    return search_hits.unionByName(detail_hits).select(
        "*",
        (F.col("found") / F.col("tried")).alias("rate"),
        (prior_matches / prior_attempts).alias("prior_rate"),
        (matches * prior_attempts * 10 < attempts * prior_matches * 9)
        .eqNullSafe(True)
        .alias("alert"),
    )
