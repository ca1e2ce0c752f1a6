"""Extraction job: reads stored pages and model replies, and writes messages, snapshots and quarantine tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.listings import listing_json
from hearthline.functions.text import is_non_empty
from hearthline.operators.attribute_rules import RuleReader
from hearthline.operators.crawl import (
    CARD_ID,
    Crawl,
    failed_cards,
    failed_pages,
    listing_records,
    trace_runs,
)
from hearthline.operators.messages import decode_messages, with_listing_columns
from hearthline.operators.rows import get_latest_per_key
from hearthline.plans.inputs import read_crawl
from hearthline.schemas import LISTING_COLUMNS
from hearthline.sources.folders import (
    children,
    exists,
    resolve_job_folder,
    get_or_create_folder_id,
    materialize,
    read_batches,
    write_once_and_read,
    save_table,
    run_concurrently,
    write_once,
)
from hearthline.sources.snapshots import read_snapshots, save_snapshots
from hearthline.sources.topics import LISTING_TOPIC, FolderTopic, Topic, to_messages

# A message's offset packs page, card and revision, so a correction sorts right after the message that it corrects.
_REVISION_BITS = 20
_CARD_BITS = 28
_SENT_DDL = "run_id bigint, page_num int, card_pos int, revision int, link string, digest bigint"


def _encode_offset(revision: Column) -> Column:
    card_key = F.shiftleft(F.col("page_num").cast("bigint"), _CARD_BITS) + F.col(
        "card_pos"
    )
    return F.shiftleft(card_key, _REVISION_BITS) + revision


def detect_record_changes(
    records: DataFrame, runs: DataFrame, sent_log: DataFrame
) -> DataFrame:
    """Return the cards whose record differs from the one last published, with ``new`` and ``old`` structs."""
    prior_revisions = sent_log.join(
        runs.select("run_id", F.col("revision").alias("now")), "run_id"
    ).where("revision < now")
    latest_sent = get_latest_per_key(prior_revisions, CARD_ID, ["revision"]).dropna(
        subset="digest"
    )
    old_records = latest_sent.select(
        *CARD_ID, F.struct("link", "digest", "revision").alias("old")
    )
    digest = F.xxhash64(listing_json()).alias("digest")
    payload = listing_json(F.col("extras")).alias("text")
    joined = records.select(
        *CARD_ID, F.struct("link", digest, payload).alias("new")
    ).join(old_records, list(CARD_ID), "full")
    changed = joined.where(~F.col("new.digest").eqNullSafe(F.col("old.digest")))
    return changed.join(runs.select("run_id", "started_at", "revision"), "run_id")


def build_change_messages(changes: DataFrame) -> DataFrame:
    """Build one message per change, keyed by link. Messages sort by run start time, run ID, then crawl order."""
    link = F.when(F.col("new").isNull(), F.col("old.link")).otherwise(F.col("new.link"))
    offset = _encode_offset(F.col("revision"))
    revoked_offset = _encode_offset(F.col("old.revision"))
    return to_messages(
        changes,
        link,
        F.col("new.text"),
        F.col("started_at"),
        F.col("run_id"),
        offset,
        revoked_offset,
    )


def summarise_card_history(messages: DataFrame) -> DataFrame:
    """Return each card's latest record in ``messages`` and its ``change`` since the run's first extraction."""
    card_key = F.shiftright("msg_offset", _REVISION_BITS)
    is_original = F.col("msg_offset") % 2**_REVISION_BITS == 0
    page_and_position = F.shiftright(card_key, _CARD_BITS).cast("int"), (
        card_key % 2**_CARD_BITS
    ).cast("int")
    has_value = F.col("msg_value").isNotNull()
    cards = messages.withColumns(
        dict(zip(CARD_ID, (F.col("msg_partition"), *page_and_position)))
    ).groupBy(*CARD_ID)
    histories = cards.agg(
        F.max(F.when(is_original, F.col("msg_value"))).alias("original"),
        F.max_by("msg_value", F.when(has_value, F.col("msg_offset"))).alias("last"),
        F.max_by(has_value, "msg_offset").alias("stands"),
    )
    change_type = (
        F.when(~F.col("stands"), "withdrawn")
        .when(F.col("original").isNull(), "added")
        .when(F.col("original") == F.col("last"), "unchanged")
        .otherwise("changed")
    )
    decoded = with_listing_columns(histories, F.col("last").cast("string"))
    return decoded.select(*CARD_ID, change_type.alias("change"), *LISTING_COLUMNS)


@dataclass(frozen=True)
class Extraction:
    """Publishes every record exactly once across restarts, and publishes corrections when records change.

    Pages and replies may arrive arbitrarily late, so a run is never final. Each run is recorded with the input
    it was built from. When more input arrives, the run gets a new revision, which publishes one correction per
    added, changed or withdrawn record and saves a new snapshot.

    Runs are processed in numbered batches (``sitting-NNNNNN`` on disk). A batch first checkpoints its runs and
    their trace, then writes each output atomically to a per-batch folder, and finally marks its runs as done.
    On restart, an interrupted batch is completed from its checkpoint before any new runs are processed.
    """

    spark: SparkSession
    topic: Topic
    folder: str

    def done_runs(self) -> DataFrame:
        """Return each extracted run with its latest ``revision`` and that revision's ``input``."""
        completed = read_batches(
            self.spark,
            f"{self.folder}/done",
            "run_id bigint, revision int, input string",
        )
        return get_latest_per_key(completed, ["run_id"], ["revision"])

    def records(self) -> DataFrame:
        """Return the records from the latest revision of every run."""
        trace = self.spark.read.parquet(
            f"{self.folder}/trace", recursiveFileLookup=True
        )
        if len(children(self.spark, f"{self.folder}/trace")) > 1:
            trace = trace.join(self.done_runs(), ["run_id", "revision"], "left_semi")
        return listing_records(trace).drop("extras", "fate")

    def run(self, crawl: Crawl, only: Column | None = None) -> None:
        """Extract the runs that are new or have new input, optionally filtered by the ``only`` predicate."""
        batch_id = len(children(self.spark, f"{self.folder}/done"))
        interrupted = exists(self.spark, self._path("runs", batch_id))
        if interrupted:
            self._sit(
                crawl.of_runs(self.spark.read.parquet(self._path("runs", batch_id))),
                batch_id,
            )
            batch_id += 1
        selected_runs = crawl.runs_with_input().where(
            F.lit(True) if only is None else only
        )
        run_states = selected_runs.join(
            self.done_runs().withColumnRenamed("input", "built_from"), "run_id", "left"
        )
        pending = run_states.where(
            ~F.col("input").eqNullSafe(F.col("built_from"))
        ).drop("built_from")
        pending = pending.withColumn(
            "revision", F.coalesce(F.col("revision") + 1, F.lit(0))
        )
        if batch_id == 0 and only is None:
            # Every run is pending, so the crawl does not need filtering.
            self._sit(
                replace(
                    crawl,
                    runs=write_once_and_read(pending, self._path("runs", batch_id)),
                ),
                batch_id,
            )
        elif not (pending := materialize(pending)).isEmpty():
            self._sit(
                crawl.of_runs(
                    write_once_and_read(pending, self._path("runs", batch_id))
                ),
                batch_id,
            )

    def _path(self, output: str, batch_id: int) -> str:
        return f"{self.folder}/{output}/sitting-{batch_id:06d}"

    def _sit(self, crawl: Crawl, batch_id: int) -> None:
        trace_with_revision = trace_runs(crawl).join(
            crawl.runs.select("run_id", "revision"), "run_id"
        )
        trace = write_once_and_read(trace_with_revision, self._path("trace", batch_id))
        records = listing_records(trace)
        changes = detect_record_changes(
            records,
            crawl.runs,
            read_batches(self.spark, f"{self.folder}/sent", _SENT_DDL),
        )
        sent_log = changes.select(*CARD_ID, "revision", "new.link", "new.digest")
        # Several extraction jobs may share a topic, and each numbers its batches from zero.
        publisher_id = get_or_create_folder_id(self.spark, f"{self.folder}/publisher")
        run_concurrently(
            self.spark,
            lambda: self.topic.publish(
                build_change_messages(changes), f"{publisher_id}/sitting-{batch_id:06d}"
            ),
            lambda: write_once(sent_log, self._path("sent", batch_id)),
            lambda: save_snapshots(
                crawl.runs, records, f"{self.folder}/snapshots", batch_id
            ),
            lambda: write_once(
                failed_cards(trace), self._path("quarantine/cards", batch_id)
            ),
            lambda: write_once(
                failed_pages(trace), self._path("quarantine/pages", batch_id)
            ),
        )
        write_once(
            crawl.runs.select("run_id", "revision", "input"),
            self._path("done", batch_id),
        )


def _create_folder_extraction_job(spark: SparkSession, folder: str) -> Extraction:
    return Extraction(spark, FolderTopic(f"{folder}/topics", LISTING_TOPIC), folder)


def listing_extraction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract listing records from stored pages and model replies, publish them and save a snapshot per run."""
    job = _create_folder_extraction_job(
        spark, resolve_job_folder(spark, "listing_extraction", out_dir)
    )
    job.run(read_crawl(spark, data_dir))
    return job.records()


def listing_extraction_by_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full extraction job with rule-based attribute extraction instead of a model."""
    job = _create_folder_extraction_job(
        spark, resolve_job_folder(spark, "listing_extraction_by_rules", out_dir)
    )
    job.run(read_crawl(spark, data_dir, RuleReader()))
    return job.records()


def listing_extraction_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the older half of the runs, resume with the rest, and count the published messages per run."""
    job = _create_folder_extraction_job(
        spark, resolve_job_folder(spark, "listing_extraction_resume", out_dir)
    )
    crawl = read_crawl(spark, data_dir)
    median_run_id = crawl.runs.agg(F.percentile_approx("run_id", 0.5)).first()[0]
    job.run(crawl, only=F.col("run_id") <= median_run_id)
    job.run(crawl)
    published = decode_messages(job.topic.read(spark), ["price"])
    counts = published.groupBy(F.col("msg_partition").alias("run_id")).agg(
        F.count("*").alias("messages"),
        F.count_distinct("link").alias("links"),
        F.count_if(is_non_empty(F.col("price"))).alias("priced"),
    )
    return crawl.runs.select("run_id").join(counts, "run_id", "left").fillna(0)


def listing_extraction_lenient(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract in lenient mode: drop only the invalid cards, and keep the floor plan when a model call fails."""
    folder = resolve_job_folder(spark, "listing_extraction_lenient", out_dir)
    trace = materialize(trace_runs(read_crawl(spark, data_dir), lenient=True))
    records = listing_records(trace, lenient=True).withColumn(
        "recovered", F.col("fate") == "skipped"
    )
    saved_records, _ = run_concurrently(
        spark,
        lambda: save_table(records.drop("fate"), f"{folder}/records"),
        lambda: save_table(failed_cards(trace), f"{folder}/quarantine/cards"),
    )
    return saved_records.drop("extras")


def run_snapshot_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each finished run's records as a JSON snapshot, then read the snapshots back and summarise them."""
    folder = f"{resolve_job_folder(spark, 'run_snapshot_export', out_dir)}/snapshots"
    crawl = read_crawl(spark, data_dir)
    save_snapshots(crawl.runs, listing_records(trace_runs(crawl)), folder)
    links = F.col("listings.link")
    return read_snapshots(spark, folder).select(
        "run_id",
        "snapshot_name",
        F.size("listings").cast("bigint").alias("records"),
        F.size(F.array_distinct(F.array_compact(links))).cast("bigint").alias("links"),
        F.size(F.flatten(F.array_compact("listings.pictures")))
        .cast("bigint")
        .alias("pictures"),
        F.try_element_at(links, F.lit(1)).alias("first_link"),
        F.try_element_at(links, F.lit(-1)).alias("last_link"),
    )
