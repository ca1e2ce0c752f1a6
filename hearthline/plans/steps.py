"""Individual steps of the extraction, consumer and user feed pipelines, run over full tables.

Use these to inspect intermediate results when debugging a job. Each calls the
same code as the job itself.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import prompts, urls
from hearthline.functions.listings import listing_json, decode_message
from hearthline.operators import crawl, messages, model_calls, pages, users
from hearthline.plans.inputs import (
    read_validated_responses,
    read_crawl,
    read_detail_pages,
    read_messages,
    read_replies,
    read_search_pages,
    read_store,
)
from hearthline.plans.pages import detail_page_scan
from hearthline.schemas import LISTING_COLUMNS, MESSAGE_ID, USER_COLUMNS
from hearthline.sources.folders import resolve_job_folder
from hearthline.sources.listing_store import CatalogStore, derive_table_name
from hearthline.sources.tables import read_table


def fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned search URLs with all their fetches, and each run's detail URLs with their latest fetch.

    Fetch columns are null for URLs that were never fetched. Fetch IDs are matched first, and the HTML is joined last.
    """
    frontier = crawl.build_frontier(read_table(spark, data_dir, "search_locations"))
    search_pages = read_table(spark, data_dir, "search_pages")
    fetch_metadata = search_pages.select("search_id", "run_id", "url").join(
        read_table(spark, data_dir, "crawl_runs"), "run_id"
    )
    matched = frontier.join(fetch_metadata, ["location_id", "url"], "left")
    search_fetches = matched.join(
        search_pages.select("search_id", "url", "html"), ["search_id", "url"], "left"
    )
    search_fetches = search_fetches.select(
        F.lit("search").alias("kind"), "run_id", "url", "search_id", "html"
    )
    detail_fetches = detail_page_scan(spark, data_dir).select(
        F.lit("detail"), "run_id", "url", "detail_id", "html"
    )
    return search_fetches.union(detail_fetches).withColumnRenamed(
        "search_id", "fetch_id"
    )


def results_containers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched search page has a results container; null if the page failed to load."""
    fetches = read_search_pages(spark, data_dir).select("search_id", "html")
    return pages.scan_search_pages(fetches, ["has_container"])


def cards_before_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that each run reaches before pagination ends."""
    used_pages = (
        crawl.trace_search_pages(read_crawl(spark, data_dir))
        .where("used")
        .select("run_id", "page_num", "cards")
    )
    return pages.explode_cards(used_pages).dropna(subset="card_pos")


def _read_detail_parts(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return pages.scan_detail_pages(
        read_detail_pages(spark, data_dir).select("detail_id", "html"), parts
    )


def detail_page_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched detail page has a root element, and which sections it contains."""
    return _read_detail_parts(
        spark, data_dir, "has_root", "has_gallery", "has_block", "has_thumbnail"
    )


def floor_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``srcset`` and URL of every floor-plan thumbnail, or nulls if it is malformed."""
    thumbnails = _read_detail_parts(
        spark, data_dir, "has_thumbnail", "plan_srcset"
    ).where("has_thumbnail")
    return thumbnails.select(
        "detail_id",
        "plan_srcset",
        urls.floor_plan_url(F.col("plan_srcset")).alias("floor_plan"),
    )


def card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each card on a used page to the media from the latest fetch of its link in the same run."""
    fetches = crawl.last_detail_fetches(read_crawl(spark, data_dir))
    return cards_before_last_page(spark, data_dir).join(
        fetches, ["run_id", "link"], "left"
    )


def sent_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that precede the first failure on each used page."""
    cards = crawl.trace_runs(read_crawl(spark, data_dir), with_pictures=False)
    return cards.where(F.col("fate") == "sent").select(
        *crawl.CARD_ID, "link", "detail_id"
    )


def merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing records in crawl order before publishing, including unrequested fields from model responses."""
    return crawl.listing_records(crawl.trace_runs(read_crawl(spark, data_dir))).drop(
        "fate"
    )


def extraction_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extraction prompt for each page that is eligible for a model call."""
    prompt_inputs = model_calls.extract_prompt_markup(
        read_detail_pages(spark, data_dir)
    )
    return prompt_inputs.select(
        "detail_id", prompts.build_extraction_prompt(F.col("markup")).alias("prompt")
    )


def reply_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response text of each answered model call, with and without its code fence."""
    calls = model_calls.resolve_call_outcomes(read_replies(spark, data_dir)).where(
        F.col("outcome") == "answered"
    )
    stripped_text = prompts.strip_code_fence(F.col("text")).alias("unfenced")
    return model_calls.with_reply_text(calls).select("detail_id", "text", stripped_text)


def encoded_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored listing as a JSON message payload in bytes."""
    return read_store(spark, data_dir).select(
        "link", listing_json().cast("binary").alias("msg_value")
    )


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payload of every delivery as text."""
    deliveries = read_table(spark, data_dir, "listing_messages")
    return deliveries.select(
        *MESSAGE_ID, decode_message(F.col("msg_value")).alias("text")
    )


def decoded_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every delivery into listing columns, with its rejection reason, if any."""
    return messages.decode_messages(read_messages(spark, data_dir)).select(
        *MESSAGE_ID, *LISTING_COLUMNS, "reason"
    )


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consumer's output in one batch: the latest accepted message for each link."""
    return messages.get_latest_listings(read_messages(spark, data_dir)).select(
        *LISTING_COLUMNS
    )


def seeded_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the store at consumer startup: seeded with the existing rows and registered in the catalog."""
    folder = resolve_job_folder(spark, "seeded_store", out_dir)
    store = CatalogStore(spark, f"{folder}/store", derive_table_name(spark, folder))
    store.seed(read_store(spark, data_dir))
    store.ensure()
    return spark.table(store.name)


def parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every profile response with its first result and its skip reason, if any."""
    return read_validated_responses(spark, data_dir).select(
        "request_id", "feed_run_id", "requested_at", "result", "reason"
    )


def requests_within_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile requests made before their polling run's deadline."""
    return (
        read_table(spark, data_dir, "user_responses")
        .where(users.is_within_run())
        .drop("body")
        .distinct()
    )


def flattened_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flattened records that the user feed would publish, in one batch."""
    return (
        users.flatten_users(read_validated_responses(spark, data_dir))
        .select("request_id", *USER_COLUMNS)
        .distinct()
    )
