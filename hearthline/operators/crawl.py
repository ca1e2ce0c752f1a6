"""Build listing records from the stored fetches of crawl runs.

A run processes pages in order until one has no results, and each page's cards until one fails. That order is
reconstructed from columns. Fetches are first deduplicated by aggregation, so each window partition covers at most
one run's planned pages. The join key is run and link, which spreads a promoted link across its runs to avoid skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.prompts import extra_answer_members
from hearthline.functions.text import is_non_empty
from hearthline.functions.urls import search_url
from hearthline.operators.joins import prepare_lookup
from hearthline.operators.messages import with_listing_columns
from hearthline.operators.model_calls import parse_model_answers
from hearthline.operators.pages import (
    explode_cards,
    extract_page_media,
    scan_search_pages,
)
from hearthline.operators.rows import get_latest_per_key, with_computed_columns
from hearthline.schemas import LISTING_COLUMNS
from hearthline.session import BROADCAST_ROWS
from hearthline.website import DEFAULT_SITE, SiteConfig

CARD_ID = ("run_id", "page_num", "card_pos")


class AttributeReader(Protocol):
    """Extracts attributes from ``parts`` of detail pages, which are parsed in the same scan as the pictures."""

    parts: Sequence[str]

    def with_extract(self, parsed_pages: DataFrame) -> DataFrame:
        """Add ``extract``, the single string the reader needs from ``parts`` after pages are joined to cards."""

    def with_answers(self, cards: DataFrame, needs_answer: Column) -> DataFrame:
        """Add ``outcome`` and ``answer``, as in ``parse_model_answers``, at least where ``needs_answer`` is true."""


@dataclass(frozen=True)
class Crawl:
    """Stored crawl data for a site. Attributes come from either recorded ``replies`` or a ``reader``."""

    runs: DataFrame
    search_pages: DataFrame
    detail_pages: DataFrame
    replies: DataFrame | None = None
    reader: AttributeReader | None = None
    site: SiteConfig = DEFAULT_SITE

    def runs_with_input(self) -> DataFrame:
        """Return the runs with ``input``, a JSON summary of their current page and reply counts and finish time."""
        ingested = self.search_pages.select("run_id", F.lit("searches").alias("kind"))
        ingested = ingested.union(self.detail_pages.select("run_id", F.lit("details")))
        if self.replies is not None:
            attempts = (
                self.replies.select("detail_id", "attempt")
                .distinct()
                .join(self.detail_pages, "detail_id")
            )
            ingested = ingested.union(attempts.select("run_id", F.lit("replies")))
        counts = [
            F.count_if(F.col("kind") == kind).alias(kind)
            for kind in ("searches", "details", "replies")
        ]
        run_counts = self.runs.join(
            ingested.groupBy("run_id").agg(F.struct(*counts).alias("rows")),
            "run_id",
            "left",
        )
        finished_micros = F.unix_micros("finished_at").alias("finished")
        return run_counts.withColumn(
            "input", F.to_json(F.struct("rows.*", finished_micros))
        ).drop("rows")

    def at_finish(self) -> "Crawl":
        """Return the crawl as of each run's finish time. Unfinished runs have no pages or replies."""
        finish_times = prepare_lookup(self.runs.select("run_id", "finished_at"))

        def drop_late_rows(df: DataFrame, time_col: str) -> DataFrame:
            return (
                df.join(finish_times, "run_id")
                .where(F.col(time_col) <= F.col("finished_at"))
                .select(*df.columns)
            )

        replies = self.replies
        if replies is not None:
            run_replies = replies.join(
                self.detail_pages.select("detail_id", "run_id"), "detail_id"
            )
            replies = drop_late_rows(run_replies, "sent_at").drop("run_id")
        searches, details = (
            drop_late_rows(pages, "fetched_at")
            for pages in (self.search_pages, self.detail_pages)
        )
        return replace(
            self, search_pages=searches, detail_pages=details, replies=replies
        )

    def of_runs(self, runs: DataFrame) -> "Crawl":
        """Restrict the crawl to ``runs``. Other runs' rows are filtered early where that needs no shuffle of HTML.

        The ID range predicates are pushed down to the scans, which skip all older files.
        """
        run_count, min_run_id, max_run_id = runs.agg(
            F.count("*"), F.min("run_id"), F.max("run_id")
        ).first()

        def prune(pages: DataFrame) -> DataFrame:
            in_range = pages.where(F.col("run_id").between(min_run_id, max_run_id))
            is_small = run_count <= BROADCAST_ROWS.get(runs.sparkSession)
            return (
                in_range.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi")
                if is_small
                else in_range
            )

        details = prune(self.detail_pages)
        replies = self.replies
        if replies is not None:
            detail_id_range = details.agg(
                F.min("detail_id"), F.max("detail_id")
            ).first()
            replies = replies.where(F.col("detail_id").between(*detail_id_range))
        return replace(
            self,
            runs=runs,
            search_pages=prune(self.search_pages),
            detail_pages=details,
            replies=replies,
        )


def _explode_page_numbers(site: SiteConfig) -> Column:
    return F.explode(F.sequence(F.lit(1), F.lit(site.pages_per_run))).alias("page_num")


def build_frontier(locations: DataFrame, site: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Build the planned search page URLs for every location that has a slug and a name."""
    valid_locations = locations.where(
        is_non_empty(F.col("slug")) & is_non_empty(F.col("place_name"))
    )
    url = search_url(F.col("slug"), F.col("place_name"), F.col("page_num"), site)
    return valid_locations.select("*", _explode_page_numbers(site)).select(
        "location_id", "page_num", url.alias("url")
    )


def trace_search_pages(crawl: Crawl) -> DataFrame:
    """Return each run's planned pages with the ``status`` and ``cards`` of their latest fetch, and a ``used`` flag.

    ``ended`` is true from the first loaded page without a results container. Missing or failed pages do not end a run.
    """
    fetches = crawl.search_pages.where(
        F.col("page_num").between(1, crawl.site.pages_per_run)
    )
    parsed_pages = scan_search_pages(
        fetches.select("run_id", "page_num", "search_id", "html"),
        ["has_container", "cards"],
        crawl.site,
    )
    last_fetch = get_latest_per_key(parsed_pages, ["run_id", "page_num"], ["search_id"])
    pages = crawl.runs.select("run_id", _explode_page_numbers(crawl.site)).join(
        last_fetch, ["run_id", "page_num"], "left"
    )
    has_container = F.col("has_container")
    status = (
        F.when(F.col("search_id").isNull(), "missing")
        .when(has_container.isNull(), "failed")
        .when(has_container, "results")
        .otherwise("no_results")
    )
    ended = (
        F.count_if(~has_container).over(
            Window.partitionBy("run_id").orderBy("page_num")
        )
        > 0
    )
    trace = pages.select(
        "run_id",
        "page_num",
        "search_id",
        status.alias("status"),
        ended.alias("ended"),
        "cards",
    )
    return trace.withColumn("used", (F.col("status") == "results") & ~F.col("ended"))


def card_fetches(crawl: Crawl) -> DataFrame:
    """Count ``cards`` and ``fetches`` per run and ``url`` of complete cards, with the latest fetch's ``detail_id``."""
    cards = explode_cards(trace_search_pages(crawl).where("used"), crawl.site).where(
        "complete"
    )
    card_counts = cards.groupBy("run_id", F.col("link").alias("url")).agg(
        F.count("*").alias("cards")
    )
    fetch_aggs = F.count("*").alias("fetches"), F.max("detail_id").alias("detail_id")
    fetch_stats = crawl.detail_pages.groupBy("run_id", "url").agg(*fetch_aggs)
    return card_counts.join(fetch_stats, ["run_id", "url"], "left").fillna(
        {"fetches": 0}
    )


def last_detail_fetches(crawl: Crawl, with_pictures: bool = True) -> DataFrame:
    """Return the latest fetch per run and ``link``, even if it failed, with its media and any reader's ``extract``."""
    parts = crawl.reader.parts if crawl.reader else ()
    media = extract_page_media(
        crawl.detail_pages, crawl.site, with_pictures, parts
    ).withColumnRenamed("url", "link")
    if crawl.reader:
        media = crawl.reader.with_extract(media).drop(*parts)
    return get_latest_per_key(media, ["run_id", "link"], ["detail_id"])


def trace_runs(
    crawl: Crawl, with_pictures: bool = True, lenient: bool = False
) -> DataFrame:
    """Build each run's trace: one row per card on a used page, and one with a null ``card_pos`` per other page.

    Each card has its detail fetch, model answer, ``error`` and ``fate``. The ``fate`` is 'failed' for a card with
    an error, 'skipped' for later cards on the same page, and 'sent' otherwise. ``sent_so_far`` and
    ``skipped_so_far`` are running counts per run. Answers are not requested from the reader for cards that the
    page data already marks as failed or, unless ``lenient``, as skipped.
    """
    pages = trace_search_pages(crawl).withColumn(
        "cards", F.when(F.col("used"), F.col("cards"))
    )
    details = last_detail_fetches(crawl, with_pictures)
    if not crawl.reader:
        # Join answers to fetches first to avoid skew: cards without a fetch would all share a null join key.
        details = details.join(parse_model_answers(crawl.replies), "detail_id", "left")
    is_card = F.col("card_pos").isNotNull()
    card_error = F.when(~F.col("complete"), "bad_card").when(
        F.col("detail_id").isNull(), "no_detail"
    )
    trace = explode_cards(pages, crawl.site).join(details, ["run_id", "link"], "left")
    trace = trace.withColumn("error", F.when(is_card, F.coalesce(card_error, "error")))

    window = (
        Window.partitionBy("run_id")
        .orderBy("page_num", "card_pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_failed_page = F.max(
        F.when(F.col("error").isNotNull(), F.col("page_num"))
    ).over(window)
    card_outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(last_failed_page == F.col("page_num"), "skipped")
        .when(is_card, "sent")
    )
    if crawl.reader:
        needs_answer = F.col("fate").isin(*_accepted_outcomes(lenient))
        trace = crawl.reader.with_answers(
            trace.withColumn("fate", card_outcome), needs_answer
        ).drop("extract")
    error = F.coalesce("error", F.when(F.col("outcome") == "bad_reply", "bad_reply"))
    counts = {
        f"{name}_so_far": F.count_if(F.col("fate") == name).over(window)
        for name in ("sent", "skipped")
    }
    return (
        trace.withColumn("error", error)
        .withColumn("fate", card_outcome)
        .withColumns(counts)
    )


def _accepted_outcomes(lenient: bool) -> tuple[str, ...]:
    return ("sent", "skipped") if lenient else ("sent",)


def failed_cards(trace: DataFrame) -> DataFrame:
    return trace.where(F.col("fate") == "failed").select(
        *CARD_ID, "link", "detail_id", "error"
    )


def failed_pages(trace: DataFrame) -> DataFrame:
    """Return pages that failed to load, and pages that are missing before the end of the run's results."""
    is_failed = (F.col("status") == "failed") | (
        (F.col("status") == "missing") & ~F.col("ended")
    )
    return trace.where(is_failed).select(
        "run_id", "page_num", "search_id", F.col("status").alias("error")
    )


def listing_records(trace: DataFrame, lenient: bool = False) -> DataFrame:
    """Build records from the sent cards of ``trace_runs``, numbered per run by ``seq``. Duplicate links are kept.

    Each key in the model's answer overrides the matching listing column, even with a null, and the page's floor
    plan is applied last. Without an answer, a record has only address, title, link and pictures. ``extras`` holds
    the answer's remaining fields as JSON strings.

    With ``lenient``, skipped cards are kept too, and the floor plan is set even without an answer.
    """
    outcomes = _accepted_outcomes(lenient)
    numbered = trace.where(F.col("fate").isin(*outcomes)).select(
        *CARD_ID,
        sum(F.col(f"{outcome}_so_far") for outcome in outcomes)
        .cast("int")
        .alias("seq"),
        F.struct("address", "title", "link", "pictures", "floor_plan").alias("page"),
        "answer",
        "fate",
    )
    answer = F.col("answer")
    keys = F.col("keys")
    page = F.col("page")
    merged = {
        name: F.when(F.array_contains(keys, name), F.col(name)).otherwise(page[name])
        for name in ("address", "title", "link", "pictures")
    }
    merged["floor_plan"] = F.coalesce(
        F.when(answer.isNotNull() | F.lit(lenient), page["floor_plan"]), "floor_plan"
    )
    records = with_listing_columns(
        with_computed_columns(numbered, keys=F.json_object_keys(answer)), answer
    )
    return records.withColumns(merged).select(
        "run_id",
        "seq",
        "page_num",
        "card_pos",
        *LISTING_COLUMNS,
        extra_answer_members(answer, keys).alias("extras"),
        "fate",
    )
