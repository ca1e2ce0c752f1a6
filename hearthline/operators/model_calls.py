"""Send details blocks to a language model and parse its replies into attributes."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthline.functions import prompts
from hearthline.functions.json_text import json_members, strict_json
from hearthline.operators.messages import normalize_json_numbers
from hearthline.operators.pages import scan_detail_pages
from hearthline.operators.rows import with_computed_columns, with_struct_fields
from hearthline.schemas import ATTRIBUTES
from hearthline.sources import model_service
from hearthline.sources.folders import read_batches, unique_suffix, write_once
from hearthline.sources.model_service import (
    HTTP_SERVICE_UNAVAILABLE,
    DEFAULT_RETRY_POLICY,
    HTTP_OK,
    ModelClient,
    RetryPolicy,
)
from hearthline.website import DEFAULT_SITE, SiteConfig

# Serialize the client code with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(model_service)

ATTEMPT_DDL = "attempt int, sent_at timestamp, latency_ms int, http_status int, failure string, body string"


def extract_prompt_markup(
    detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return the prompt markup for every page with a gallery. Other pages are not sent to the model."""
    scanned = scan_detail_pages(
        detail_pages.select("detail_id", "html"), ["has_gallery", "details_html"], site
    )
    markup = F.coalesce("details_html", F.lit(prompts.MISSING_BLOCK_PLACEHOLDER))
    return scanned.where("has_gallery").select("detail_id", markup.alias("markup"))


def with_request_body(model_inputs: DataFrame) -> DataFrame:
    """Add the ``request`` body for each ``markup``."""
    return model_inputs.withColumn(
        "request",
        prompts.build_model_request(prompts.build_extraction_prompt(F.col("markup"))),
    )


@dataclass(frozen=True)
class ReplyLog:
    """A persistent log of all call attempts, identified by the request's ``key``.

    Calls cost money and are non-deterministic, so their results are written before anything reads them.
    """

    spark: SparkSession
    path: str
    key: str = "detail_id"
    key_type: str = "bigint"

    @property
    def schema(self) -> str:
        return f"{self.key} {self.key_type}, {ATTEMPT_DDL}"

    def attempts(self) -> DataFrame:
        return read_batches(self.spark, self.path, self.schema)

    def call(
        self,
        requests: DataFrame,
        client: ModelClient,
        policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    ) -> None:
        """Send every ``request`` and save the attempts. Each partition makes one call at a time."""
        key = self.key
        arrow_schema = to_arrow_schema(StructType.fromDDL(self.schema))

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = batch.to_pylist()
                attempt_rows = [
                    {key: row[key], **attempt}
                    for row in rows
                    for attempt in policy.call(client, row["request"])
                ]
                yield pa.RecordBatch.from_pylist(attempt_rows, arrow_schema)

        attempts = requests.select(key, "request").mapInArrow(
            send_requests, self.schema
        )
        write_once(attempts, f"{self.path}/calls-{unique_suffix()}")


def build_playback_requests(
    replies: DataFrame, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Build one ``playback_client`` request per page from a table of recorded attempts."""
    reply = F.struct("http_status", "failure", "body")
    recorded_replies = [
        F.first(F.when(F.col("attempt") == attempt, reply), ignorenulls=True).alias(
            str(attempt)
        )
        for attempt in range(1, policy.attempts + 1)
    ]
    return replies.groupBy("detail_id").agg(
        F.to_json(F.struct(*recorded_replies)).alias("request")
    )


def _is_terminal_attempt(policy: RetryPolicy) -> Column:
    attempt = F.col("attempt")
    return attempt.between(1, policy.attempts) & (
        (F.col("http_status") != HTTP_SERVICE_UNAVAILABLE)
        | (attempt == policy.attempts)
    )


def resolve_call_outcomes(
    attempts: DataFrame,
    key: str = "detail_id",
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Classify each call as answered, refused or exhausted, ignoring duplicates and attempts after the terminal one."""
    terminal_attempt = F.min_by(
        F.struct("attempt", "http_status", "body"),
        F.when(_is_terminal_attempt(policy), F.col("attempt")),
    )
    status = F.col("ending.http_status")
    attempt_count = F.coalesce("ending.attempt", F.lit(policy.attempts))
    wait_seconds = F.lit(
        [policy.waited_before(attempt) for attempt in range(1, policy.attempts + 1)]
    )
    return (
        attempts.groupBy(key)
        .agg(terminal_attempt.alias("ending"))
        .select(
            key,
            F.when(status == HTTP_OK, "answered")
            .when(status != HTTP_SERVICE_UNAVAILABLE, "refused")
            .otherwise("exhausted")
            .alias("outcome"),
            attempt_count.alias("attempts"),
            status.alias("last_status"),
            F.element_at(wait_seconds, attempt_count).alias("waited_s"),
            F.when(status == HTTP_OK, F.col("ending.body")).alias("body"),
        )
    )


def with_reply_text(calls: DataFrame) -> DataFrame:
    """Add ``text``: the model output extracted from the response ``body``, or null."""
    validated = with_computed_columns(calls, _body=strict_json(F.col("body")))
    return with_computed_columns(
        validated, text=prompts.extract_response_text(F.col("_body"))
    ).drop("_body")


def parse_model_answers(
    attempts: DataFrame,
    key: str = "detail_id",
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Return each call's ``outcome`` and, where that is 'ok', its ``answer`` as a compact JSON object.

    A call that was not answered, or whose answer is JSON but not an object, yields 'no_answer'. A response whose
    text is missing or is not strict JSON yields 'bad_reply'.
    """
    calls = with_reply_text(resolve_call_outcomes(attempts, key, policy))
    stripped = calls.withColumn("text", prompts.strip_code_fence(F.col("text")))
    answer = F.col("answer")
    outcome = (
        F.when(answer.startswith("{"), "ok")
        .when(answer.isNull() & (F.col("outcome") == "answered"), "bad_reply")
        .otherwise("no_answer")
    )
    return with_computed_columns(stripped, answer=strict_json(F.col("text"))).select(
        key,
        outcome.alias("outcome"),
        F.when(answer.startswith("{"), answer).alias("answer"),
    )


def with_attributes(answers: DataFrame) -> DataFrame:
    """Replace ``answer`` with the attribute columns, which are null when there is no answer."""
    answer = F.col("answer")
    return normalize_json_numbers(
        with_struct_fields(answers, json_members(answer, ATTRIBUTES)),
        answer,
        ATTRIBUTES,
    ).drop("answer")


def get_valid_answers(replies: DataFrame) -> DataFrame:
    """Return the ``answer`` for every page whose outcome is 'ok'."""
    return parse_model_answers(replies).where(F.col("outcome") == "ok").drop("outcome")
