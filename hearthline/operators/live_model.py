"""Batch inference against a hosted language model, deduplicating prompts so that each is paid for once."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.prompts import MISSING_BLOCK_PLACEHOLDER
from hearthline.operators.joins import join_salted
from hearthline.operators.model_calls import (
    ReplyLog,
    parse_model_answers,
    with_request_body,
)
from hearthline.operators.rows import get_latest_per_key
from hearthline.sources.folders import resolve_job_folder, materialize
from hearthline.sources.model_service import (
    DEFAULT_RETRY_POLICY,
    ModelClient,
    RetryPolicy,
)

DEFAULT_CONCURRENCY = 8


@dataclass(frozen=True)
class LiveModelReader:
    """Extracts attributes by calling a model, with at most ``concurrency`` concurrent calls.

    Replies are cached by markup hash and saved in batches of about ``calls_per_save``, so a crash or a
    lost executor repeats at most one batch. A rerun sends only markup that has no valid answer yet.
    """

    client: ModelClient
    replies_dir: str
    concurrency: int = DEFAULT_CONCURRENCY
    policy: RetryPolicy = DEFAULT_RETRY_POLICY
    calls_per_save: int = 100_000

    parts = ("details_html",)

    def with_extract(self, scanned: DataFrame) -> DataFrame:
        return scanned.withColumn(
            "extract", F.coalesce("details_html", F.lit(MISSING_BLOCK_PLACEHOLDER))
        )

    def with_answers(self, cards: DataFrame, needs_answer: Column) -> DataFrame:
        cards = materialize(cards)
        model_inputs = (
            cards.where(needs_answer)
            .select("run_id", "detail_id", F.col("extract").alias("markup"))
            .distinct()
        )
        # Including run_id in the join key avoids skew: cards without a fetch would otherwise share one partition.
        return cards.drop("extract").join(
            self.answers(model_inputs), ["run_id", "detail_id"], "left"
        )

    def answers(self, model_inputs: DataFrame) -> DataFrame:
        """Replace ``markup`` with ``outcome`` and ``answer``. The input must have a ``detail_id``."""
        pages = materialize(
            model_inputs.withColumn("block_hash", F.sha2("markup", 256))
        )
        blocks = materialize(pages.groupBy("block_hash", "markup").count())
        reply_log = ReplyLog(
            model_inputs.sparkSession, self.replies_dir, "block_hash", "string"
        )
        valid_answers = self._latest_outcomes(reply_log).where(F.col("outcome") == "ok")
        self._ask(blocks.join(valid_answers, "block_hash", "left_anti"), reply_log)
        outcomes = blocks.drop("markup").join(
            self._latest_outcomes(reply_log), "block_hash"
        )
        joined = join_salted(
            pages,
            materialize(outcomes),
            ["block_hash"],
            size="count",
            row_id="detail_id",
        )
        return joined.select(*model_inputs.drop("markup").columns, "outcome", "answer")

    def _latest_outcomes(self, reply_log: ReplyLog) -> DataFrame:
        latest_attempts = get_latest_per_key(
            reply_log.attempts(), ["block_hash"], ["sent_at", "attempt"]
        )
        return parse_model_answers(latest_attempts, "block_hash", self.policy)

    def _ask(self, pending: DataFrame, reply_log: ReplyLog) -> None:
        """Send pending markup to the model in batches, staging it once so each batch reads only its own partition."""
        num_batches = math.ceil(pending.count() / self.calls_per_save)
        if not num_batches:
            return
        staging_dir = resolve_job_folder(reply_log.spark, "model_questions")
        batched = pending.withColumn(
            "instalment", F.pmod(F.xxhash64("block_hash"), F.lit(num_batches))
        )
        batched.repartition("instalment").write.partitionBy("instalment").parquet(
            staging_dir
        )
        staged = reply_log.spark.read.parquet(staging_dir)
        for batch_id in range(num_batches):
            batch = staged.where(F.col("instalment") == batch_id)
            reply_log.call(
                with_request_body(batch.repartition(self.concurrency, "block_hash")),
                self.client,
                self.policy,
            )
