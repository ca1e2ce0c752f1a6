"""Consume the listing topic and write to the listing store, the quarantine and the audit ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.joins import prepare_lookup
from hearthline.operators.messages import (
    get_accepted_deliveries,
    filter_valid_listings,
    decode_messages,
    repair_messages,
)
from hearthline.operators.rows import cached
from hearthline.plans.extraction import Extraction, summarise_card_history
from hearthline.plans.inputs import read_crawl, read_store
from hearthline.schemas import LISTING_COLUMNS, MESSAGE_ID, MESSAGE_ORDER
from hearthline.sources.folders import (
    resolve_job_folder,
    materialize,
    read_batches,
    save_table,
    run_concurrently,
    unique_suffix,
    write_once,
)
from hearthline.sources.listing_store import (
    STORE_TABLE,
    CatalogStore,
    ListingStore,
    open_store,
    derive_table_name,
)
from hearthline.sources.tables import stream_table
from hearthline.sources.topics import LISTING_TOPIC, FolderTopic, Topic
from hearthline.streaming.runner import (
    STOP_WHEN_CAUGHT_UP,
    StreamCheckpoint,
    Until,
    run_stream,
)

MAIN_CHECKPOINT = "main"
BACKLOG_BATCHES = 3

_QUARANTINE_DDL = "msg_time timestamp, msg_partition bigint, msg_offset bigint, reason string, msg_key binary, msg_value binary"
_LEDGER_DDL = "msg_partition bigint, deliveries bigint, refused bigint, last_offset bigint, batch string"


@dataclass(frozen=True)
class Consumer:
    """Upserts a message stream into a store, keeping checkpoints, quarantine and ledger under ``folder``.

    Applying corrections requires the source ``topic``, which is used to look up the revoked messages.
    """

    spark: SparkSession
    store: ListingStore
    folder: str
    topic: Topic | None = None

    def position(self, name: str = MAIN_CHECKPOINT) -> StreamCheckpoint:
        return StreamCheckpoint(self.spark, f"{self.folder}/positions/{name}")

    def run(
        self,
        messages: DataFrame,
        position: str = MAIN_CHECKPOINT,
        until: Until = STOP_WHEN_CAUGHT_UP,
    ) -> None:
        """Resume from the checkpoint named ``position``, or replay from the earliest message if it does not exist."""
        self.store.ensure()
        decoded = decode_messages(
            messages.withColumn("msg_partition", F.col("msg_partition").cast("bigint"))
        )
        is_correction = F.col("msg_revokes").isNotNull() if self.topic else F.lit(False)
        # A correction with a null value has nothing to store, but is still valid.
        is_rejected = F.col("reason").isNotNull() & ~(
            is_correction & F.col("msg_value").isNull()
        )
        rejected_payload = F.when(is_rejected, F.struct("msg_key", "msg_value")).alias(
            "refused"
        )
        stream = decoded.select(
            *LISTING_COLUMNS,
            *MESSAGE_ORDER,
            "reason",
            rejected_payload,
            is_correction.alias("revokes"),
        )
        checkpoint = self.position(position)
        run_stream(
            stream,
            lambda batch_df, batch_id: self.apply_batch(
                batch_df, checkpoint.batch_name(batch_id)
            ),
            checkpoint,
            until,
        )

    def apply_batch(self, batch_df: DataFrame, name: str) -> None:
        """Write a decoded batch to the store, quarantine and ledger, using ``name`` to make retries idempotent."""
        rejected = batch_df.dropna(subset="refused").select(
            *MESSAGE_ORDER, "reason", "refused.*"
        )
        ledger_entries = batch_df.groupBy("msg_partition").agg(
            F.count("*").alias("deliveries"),
            F.count("refused").alias("refused"),
            F.max("msg_offset").alias("last_offset"),
            F.lit(name).alias("batch"),
        )
        with cached(batch_df):
            run_concurrently(
                self.spark,
                lambda: self.store.upsert(filter_valid_listings(batch_df), name),
                lambda: write_once(
                    rejected, f"{self.folder}/quarantine/messages/{name}"
                ),
                lambda: write_once(ledger_entries, f"{self.folder}/ledger/{name}"),
            )
            if self.topic and batch_df.where("revokes").count():
                self._undo(batch_df.where("revokes"))

    def _undo(self, corrections: DataFrame) -> None:
        """Roll back each link affected by the corrections to its latest non-revoked message."""
        history = self.topic.read(self.spark)
        id_columns = list(MESSAGE_ID)
        revocations = history.dropna(subset="msg_revokes").select(
            *id_columns, "msg_revokes"
        )
        revoked_id_columns = "msg_partition", F.col("msg_revokes").alias("msg_offset")
        newly_revoked_ids = prepare_lookup(
            revocations.join(corrections, id_columns, "left_semi").select(
                *revoked_id_columns
            )
        )
        # Messages are keyed by link, so only messages for the affected links need to be decoded.
        affected_keys = prepare_lookup(
            history.join(newly_revoked_ids, id_columns, "left_semi")
            .select("msg_key")
            .distinct()
        )
        affected = materialize(
            get_accepted_deliveries(history.join(affected_keys, "msg_key", "left_semi"))
        )
        revoked_ids = prepare_lookup(revocations.select(*revoked_id_columns))
        self.store.revoke(
            affected.join(revoked_ids, id_columns, "left_semi"),
            affected.join(revoked_ids, id_columns, "left_anti"),
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected messages, deduplicated across redeliveries and replays."""
        return read_batches(
            self.spark, f"{self.folder}/quarantine/messages", _QUARANTINE_DDL
        ).distinct()

    def ledger(self, position: str = MAIN_CHECKPOINT) -> DataFrame:
        """Return message counts and the last offset per batch and partition for the given checkpoint."""
        return read_batches(
            self.spark,
            f"{self.folder}/ledger/{self.position(position).id}",
            _LEDGER_DDL,
        )


def _create_isolated_consumer(
    spark: SparkSession, folder: str, topic: Topic | None = None
) -> Consumer:
    """Create a consumer with a dedicated store whose table name is derived from ``folder``."""
    return Consumer(
        spark,
        CatalogStore(spark, f"{folder}/store", derive_table_name(spark, folder)),
        folder,
        topic,
    )


def _stream_stored_topic(consumer: Consumer, data_dir: str) -> DataFrame:
    return stream_table(
        consumer.spark, data_dir, "listing_messages", consumer.folder, BACKLOG_BATCHES
    )


def listing_consumer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = STORE_TABLE,
) -> DataFrame:
    """Upsert the latest accepted message per link from the listing topic into the store, and return the store.

    The store is the catalog table named ``table``, which is created if missing. An existing table keeps its rows
    and columns, even if it was created externally; see ``open_store``.
    """
    folder = resolve_job_folder(spark, "listing_consumer", out_dir)
    consumer = Consumer(spark, open_store(spark, f"{folder}/store", table), folder)
    consumer.run(_stream_stored_topic(consumer, data_dir))
    return consumer.store.read()


def listing_consumer_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover from a lost checkpoint: after a partial run, replay the whole topic into the populated store."""
    consumer = _create_isolated_consumer(
        spark, resolve_job_folder(spark, "listing_consumer_replay", out_dir)
    )
    _, messages = run_concurrently(
        spark,
        lambda: consumer.store.seed(read_store(spark, data_dir)),
        lambda: _stream_stored_topic(consumer, data_dir),
    )
    consumer.run(messages, until=Until(batches=1))
    consumer.run(messages, position=f"replay-{unique_suffix()}")
    return consumer.store.read()


def listing_consumer_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the consumer after one batch, resume it, and return ledger totals per partition across both runs."""
    consumer = _create_isolated_consumer(
        spark, resolve_job_folder(spark, "listing_consumer_resume", out_dir)
    )
    messages = _stream_stored_topic(consumer, data_dir)
    consumer.run(messages, until=Until(batches=1))
    consumer.run(messages)
    totals = (
        consumer.ledger()
        .groupBy("msg_partition")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("refused").alias("refused"),
            F.max("last_offset").alias("last_offset"),
        )
    )
    stored_counts = consumer.store.rows.read().groupBy("msg_partition").count()
    return totals.join(stored_counts, "msg_partition", "left").select(
        F.col("msg_partition").cast("int"),
        "deliveries",
        (F.col("deliveries") - F.col("refused")).alias("accepted"),
        "refused",
        "last_offset",
        F.coalesce("count", F.lit(0)).alias("stored_links"),
    )


def crawl_to_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract records from the stored pages, publish them and consume them into the existing store.

    Returns the store with each row's source ``run_id``, which is null for rows that no run replaced.
    """
    folder = resolve_job_folder(spark, "crawl_to_store", out_dir)
    topic = FolderTopic(f"{folder}/topics", LISTING_TOPIC)
    consumer = _create_isolated_consumer(spark, folder, topic)
    run_concurrently(
        spark,
        lambda: Extraction(spark, topic, folder).run(read_crawl(spark, data_dir)),
        lambda: consumer.store.seed(read_store(spark, data_dir)),
    )
    consumer.run(topic.stream(spark))
    return consumer.store.rows.read().select(
        *LISTING_COLUMNS, F.col("msg_partition").alias("run_id")
    )


def late_crawl_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each run as of its finish time, then apply late-arriving data to the topic, snapshots and store.

    Returns the records from both extractions, read back from the topic, each with its ``change``.
    """
    folder = resolve_job_folder(spark, "late_crawl_corrections", out_dir)
    topic = FolderTopic(f"{folder}/topics", LISTING_TOPIC)
    extraction = Extraction(spark, topic, folder)
    crawl = read_crawl(spark, data_dir)
    if extraction.done_runs().isEmpty():
        extraction.run(crawl.at_finish())
    extraction.run(crawl)
    _create_isolated_consumer(spark, folder, topic).run(topic.stream(spark))
    return summarise_card_history(topic.read(spark))


def quarantine_redrive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Consume the topic, then repair and upsert the quarantined messages without overwriting newer listings.

    Saves and returns each rejected message's ``outcome``: 'stored', 'superseded' or 'unrepairable'. The
    quarantine keeps the original bytes, so a rerun gives the same result.
    """
    consumer = _create_isolated_consumer(
        spark, resolve_job_folder(spark, "quarantine_redrive", out_dir)
    )
    consumer.run(_stream_stored_topic(consumer, data_dir))
    repaired = materialize(repair_messages(consumer.quarantine()))
    consumer.store.upsert(repaired.dropna(subset="link"))
    id_columns = list(MESSAGE_ID)
    stored = (
        consumer.store.rows.read()
        .join(prepare_lookup(repaired.select(*id_columns)), id_columns)
        .select(*id_columns, F.lit("stored"))
    )
    outcome = F.when(F.col("link").isNull(), "unrepairable").otherwise(
        F.coalesce("outcome", F.lit("superseded"))
    )
    outcomes = repaired.join(
        stored.toDF(*id_columns, "outcome"), id_columns, "left"
    ).select(
        F.col("msg_partition").cast("int"),
        "msg_offset",
        "reason",
        outcome.alias("outcome"),
        *LISTING_COLUMNS,
    )
    return save_table(outcomes, f"{consumer.folder}/redrives/{unique_suffix()}")
