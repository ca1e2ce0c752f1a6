"""Extract attributes from a page's details block using a language model, rules or a trained extractor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.json_text import json_members
from hearthline.functions.prompts import answer_keys
from hearthline.functions.text import ascii_lower, ascii_trim, null_to_empty
from hearthline.functions.times import utc_day
from hearthline.operators import model_calls
from hearthline.operators.attribute_rules import rule_attributes
from hearthline.operators.folds import assign_fold
from hearthline.operators.joins import join_salted
from hearthline.operators.learned_extractor import (
    extract_attributes,
    fit_extractor,
    extract_page_pieces,
)
from hearthline.operators.live_model import DEFAULT_CONCURRENCY, LiveModelReader
from hearthline.operators.pages import scan_detail_pages
from hearthline.operators.rows import with_computed_columns
from hearthline.plans.inputs import read_detail_pages, read_replies
from hearthline.schemas import ATTRIBUTES
from hearthline.sources.folders import resolve_job_folder, materialize, save_table
from hearthline.sources.model_service import (
    HTTP_SERVICE_UNAVAILABLE,
    DEFAULT_RETRY_POLICY,
    HTTP_OK,
    PLAYBACK_RETRY_POLICY,
    HTTP_TOO_MANY_REQUESTS,
    ModelClient,
    RetryPolicy,
    playback_client,
)

LATENCY_PERCENTILES = (50, 95, 99)
_AGREEMENT_CATEGORIES = ("agree", "differ", "model_only", "rules_only", "both_blank")


def model_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model's attribute extraction request for each detail page."""
    return model_calls.with_request_body(
        model_calls.extract_prompt_markup(read_detail_pages(spark, data_dir))
    )


def _call_model_cached(
    requests: DataFrame, folder: str, client: ModelClient, policy: RetryPolicy
) -> DataFrame:
    """Send the requests that have no cached reply in ``folder``, then return all logged attempts."""
    reply_log = model_calls.ReplyLog(requests.sparkSession, f"{folder}/replies")
    reply_log.call(
        requests.join(reply_log.attempts(), "detail_id", "left_anti"), client, policy
    )
    return reply_log.attempts()


def model_call_outcomes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    client: ModelClient = playback_client,
    policy: RetryPolicy = PLAYBACK_RETRY_POLICY,
) -> DataFrame:
    """Replay the recorded replies under the retry policy, save the attempts, and return each call's outcome.

    The ``client`` receives each page's recorded replies as its request; see ``playback_client``.
    """
    requests = model_calls.build_playback_requests(
        read_replies(spark, data_dir), policy
    )
    attempts = _call_model_cached(
        requests,
        resolve_job_folder(spark, "model_call_outcomes", out_dir),
        client,
        policy,
    )
    return model_calls.resolve_call_outcomes(attempts, policy=policy)


def model_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the recorded replies into attributes, distinguishing failed calls from invalid replies."""
    answers = model_calls.parse_model_answers(read_replies(spark, data_dir))
    return model_calls.with_attributes(
        answers.withColumn("reply_keys", answer_keys(F.col("answer")))
    )


def _extract_details_markup(detail_pages: DataFrame) -> DataFrame:
    parsed_pages = scan_detail_pages(
        detail_pages.select("detail_id", "fetched_at", "html"), ["details_html"]
    )
    return parsed_pages.withColumnRenamed("details_html", "markup").dropna(
        subset="markup"
    )


def attributes_by_live_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    client: ModelClient,
    concurrency: int = DEFAULT_CONCURRENCY,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Call a hosted model for every details block, and return each page's outcome and attributes.

    Identical blocks share one call and replies are cached, so a rerun into the same folder only calls the model
    for blocks without a valid answer.
    """
    replies_dir = (
        f"{resolve_job_folder(spark, 'attributes_by_live_model', out_dir)}/replies"
    )
    blocks = _extract_details_markup(read_detail_pages(spark, data_dir)).drop(
        "fetched_at"
    )
    return model_calls.with_attributes(
        LiveModelReader(client, replies_dir, concurrency, policy).answers(blocks)
    )


def attributes_by_recorded_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes of every details block from the model replies recorded at crawl time.

    Equivalent to ``attributes_by_live_model``, but reads recorded replies instead of making new calls.
    Pages that were never sent to the model get the outcome ``no_answer``.
    """
    pages = _extract_details_markup(read_detail_pages(spark, data_dir)).select(
        "detail_id"
    )
    answers = model_calls.parse_model_answers(read_replies(spark, data_dir))
    return model_calls.with_attributes(
        pages.join(answers, "detail_id", "left").fillna({"outcome": "no_answer"})
    )


def attributes_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attributes from each details block using fixed rules, without calling the model."""
    return rule_attributes(read_detail_pages(spark, data_dir))


def attributes_by_trained_extractor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a lightweight extractor on past model answers and return out-of-fold predictions, with folds by URL."""
    labels = model_calls.get_valid_answers(read_replies(spark, data_dir))
    pieces = (
        extract_page_pieces(read_detail_pages(spark, data_dir))
        .withColumn("fold", assign_fold("url"))
        .drop("url")
    )
    pages = materialize(pieces.join(labels, "detail_id", "left"))
    extractor = fit_extractor(
        model_calls.with_attributes(pages.dropna(subset="answer"))
    )
    saved_extractor = save_table(
        extractor,
        f"{resolve_job_folder(spark, 'attributes_by_trained_extractor', out_dir)}/models/extractor",
    )
    blocks = pages.select(
        "detail_id", F.col("answer").isNotNull().alias("labelled"), "pieces", "fold"
    )
    return extract_attributes(blocks, saved_extractor).drop("fold")


def model_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-attribute agreement between the model's answers and rule-based extraction of the same pages."""
    rule_results = attributes_by_rules(spark, data_dir).select(
        "detail_id", F.struct(*ATTRIBUTES).alias("rules")
    )
    pages = rule_results.join(
        model_calls.get_valid_answers(read_replies(spark, data_dir)), "detail_id"
    )
    stack_args = [
        arg
        for name in ATTRIBUTES
        for arg in (F.lit(name), F.col("model")[name], F.col("rules")[name])
    ]
    unpivoted = with_computed_columns(
        pages, model=json_members(F.col("answer"), ATTRIBUTES)
    ).select(
        F.stack(F.lit(len(ATTRIBUTES)), *stack_args).alias(
            "attribute", "model", "rules"
        )
    )
    model_value, rule_value = (
        null_to_empty(ascii_trim(F.col(source))) for source in ("model", "rules")
    )
    category = (
        F.when((model_value == "") & (rule_value == ""), "both_blank")
        .when(model_value == "", "rules_only")
        .when(rule_value == "", "model_only")
        .when(
            (model_value == rule_value)
            | (ascii_lower(model_value) == ascii_lower(rule_value)),
            "agree",
        )
        .otherwise("differ")
    )
    # A placeholder row with a null finding keeps each attribute in the report when there are no pages to compare.
    placeholders = spark.range(1).select(
        F.explode(F.lit(list(ATTRIBUTES))), F.lit(None)
    )
    comparisons = unpivoted.select("attribute", category.alias("finding")).union(
        placeholders
    )
    counts = comparisons.groupBy("attribute").agg(
        F.count("finding").alias("pages"),
        *[
            F.count_if(F.col("finding") == name).alias(name)
            for name in _AGREEMENT_CATEGORIES
        ],
    )
    return counts.withColumn(
        "agreement", F.try_divide("agree", F.col("pages") - F.col("both_blank"))
    )


def model_answer_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cache the first valid answer for each distinct details block, and count the model calls saved."""
    blocks = _extract_details_markup(read_detail_pages(spark, data_dir)).withColumn(
        "block_hash", F.sha2("markup", 256)
    )
    answers = model_calls.get_valid_answers(read_replies(spark, data_dir))
    fetches = materialize(blocks.drop("markup").join(answers, "detail_id", "left"))
    sort_key = F.struct("fetched_at", "detail_id")
    keyed_answer = F.when(
        F.col("answer").isNotNull(), F.struct(sort_key.alias("order"), "answer")
    )
    entries = materialize(
        fetches.groupBy("block_hash").agg(
            F.count("*").alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.min(keyed_answer).alias("first"),
        )
    )
    fetches_with_entry = join_salted(
        fetches, entries, ["block_hash"], size="fetches", row_id="detail_id"
    )
    hit_counts = (
        fetches_with_entry.where(sort_key > F.col("first.order"))
        .groupBy("block_hash")
        .count()
    )
    cache = entries.join(hit_counts, "block_hash", "left").select(
        "block_hash",
        "fetches",
        "first_fetched_at",
        F.col("first.order.detail_id").alias("answer_detail_id"),
        F.coalesce("count", F.lit(0)).alias("calls_saved"),
        "first.answer",
    )
    return save_table(
        model_calls.with_attributes(cache),
        f"{resolve_job_folder(spark, 'model_answer_cache', out_dir)}/answers",
    )


def model_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily load, retries, failures and latency of the model service."""
    replies = read_replies(spark, data_dir).withColumn("day", utc_day(F.col("sent_at")))
    attempts = replies.select(
        "day", "detail_id", "attempt", "http_status", "latency_ms"
    ).distinct()
    status = F.col("http_status")
    count_conditions = {
        "retries": F.col("attempt") > 1,
        "answered": status == HTTP_OK,
        "busy": status == HTTP_SERVICE_UNAVAILABLE,
        "throttled": status == HTTP_TOO_MANY_REQUESTS,
        "unreachable": status.isNull(),
        "other_errors": ~status.isin(
            HTTP_OK, HTTP_SERVICE_UNAVAILABLE, HTTP_TOO_MANY_REQUESTS
        ),
    }
    # Latencies are integer milliseconds bounded by a timeout, so the daily histogram stays small at any volume.
    histogram = attempts.groupBy("day", "latency_ms").agg(
        F.count("*").alias("attempts"),
        F.count("latency_ms").alias("timed"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ],
    )
    day_window = Window.partitionBy("day")
    timed_count = F.sum("timed")
    ranked = histogram.withColumns(
        {
            "rank": timed_count.over(day_window.orderBy("latency_ms")),
            "of": timed_count.over(day_window),
        }
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("rank") * 100 >= F.col("of") * percent, F.col("latency_ms"))
        ).alias(f"p{percent}_ms")
        for percent in LATENCY_PERCENTILES
    ]
    usage = ranked.groupBy("day").agg(
        *[F.sum(name).alias(name) for name in ("attempts", *count_conditions)],
        *percentile_aggs,
    )
    page_counts = replies.groupBy("day").agg(
        F.count_distinct("detail_id").alias("pages")
    )
    return usage.join(page_counts, "day").select(
        "day", "attempts", "pages", *usage.drop("day", "attempts").columns
    )
