"""Batch jobs that load and compare snapshots from earlier runs and backfill the store from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.listings import stored_pictures
from hearthline.functions.text import is_non_empty
from hearthline.operators.ordered import SlicedWindow, lead_row, lag_row
from hearthline.operators.snapshots import (
    get_timestamped_records,
    get_latest_records,
    parse_snapshots,
    explode_records,
    find_invalid_files,
)
from hearthline.plans.inputs import read_store
from hearthline.schemas import LISTING_COLUMNS, VALUE_COLUMNS
from hearthline.sources.folders import (
    resolve_job_folder,
    materialize,
    save_table,
    run_concurrently,
)
from hearthline.sources.tables import read_for_parsing


def _read_parsed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_snapshots(read_for_parsing(spark, data_dir, "snapshot_files")).drop(
        "file_text"
    )


def snapshot_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the saved snapshots into one table of listing records, and quarantine the unreadable files."""
    folder = resolve_job_folder(spark, "snapshot_records", out_dir)
    snapshots = materialize(_read_parsed_snapshots(spark, data_dir))
    records = explode_records(snapshots).select(
        "snapshot_id", "record_pos", "location_id", "taken_at", *LISTING_COLUMNS
    )
    saved_records, _ = run_concurrently(
        spark,
        lambda: save_table(records, f"{folder}/records"),
        lambda: save_table(
            find_invalid_files(snapshots, need_time=False), f"{folder}/quarantine/files"
        ),
    )
    return saved_records


def snapshot_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a lost store from the saved snapshots, keeping the latest record for each link."""
    folder = resolve_job_folder(spark, "snapshot_backfill", out_dir)
    snapshots = materialize(_read_parsed_snapshots(spark, data_dir))
    records = get_timestamped_records(snapshots)
    store, _, _ = run_concurrently(
        spark,
        lambda: save_table(
            get_latest_records(records), f"{folder}/stored_listings.parquet"
        ),
        lambda: save_table(
            find_invalid_files(snapshots, need_time=True), f"{folder}/quarantine/files"
        ),
        lambda: save_table(
            records.where(F.col("reason").isNotNull()), f"{folder}/quarantine/records"
        ),
    )
    return store


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listings that were added, removed or repriced between consecutive snapshots of a location."""
    valid_snapshots = materialize(
        _read_parsed_snapshots(spark, data_dir).dropna(subset=["taken_at", "elements"])
    )
    files = valid_snapshots.select("location_id", "taken_at", "snapshot_id")
    location_window = SlicedWindow.fit(
        files, ["location_id"], ["taken_at", "snapshot_id"]
    )
    adjacent_snapshots = location_window.scan(
        files, before=lag_row("snapshot_id"), after=lead_row("snapshot_id")
    )
    records = explode_records(
        valid_snapshots.select("snapshot_id", "elements"), ["price", "link"]
    ).where(is_non_empty(F.col("link")))
    # Each record is compared twice: as the new side against the previous snapshot, and as the old side against the next.
    current_id = F.col("snapshot_id")
    snapshot_pairs = F.array(
        F.struct(F.col("before.snapshot_id").alias("old"), current_id.alias("new")),
        F.struct(current_id.alias("old"), F.col("after.snapshot_id").alias("new")),
    )
    exploded = (
        records.join(adjacent_snapshots, "snapshot_id")
        .select("*", F.inline(snapshot_pairs))
        .dropna(subset=["old", "new"])
    )
    price_pairs = exploded.groupBy("new", "link", "location_id", "old").agg(
        *[
            F.max_by(
                F.struct("price"),
                F.when(current_id == F.col(side), F.col("record_pos")),
            ).alias(f"in_{side}")
            for side in ("old", "new")
        ]
    )
    change_type = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .otherwise("repriced")
    )
    return price_pairs.where(~F.col("in_old").eqNullSafe(F.col("in_new"))).select(
        F.col("new").alias("snapshot_id"),
        "link",
        "location_id",
        F.col("old").alias("previous_id"),
        change_type.alias("change"),
        F.col("in_old.price").alias("old_price"),
        F.col("in_new.price").alias("new_price"),
    )


def store_snapshot_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose latest snapshot record is missing from the store or differs from the stored row."""
    latest_records = get_latest_records(
        get_timestamped_records(_read_parsed_snapshots(spark, data_dir))
    )
    store = read_store(spark, data_dir).withColumn(
        "pictures", stored_pictures(F.col("pictures"))
    )
    stored = F.col("stored")
    mismatched_columns = [
        F.when(stored.isNotNull() & ~stored[name].eqNullSafe(F.col(name)), name)
        for name in sorted(VALUE_COLUMNS)
    ]
    joined = latest_records.join(
        store.select("link", F.struct(*VALUE_COLUMNS).alias("stored")), "link", "left"
    )
    return joined.where(~stored.eqNullSafe(F.struct(*VALUE_COLUMNS))).select(
        "link",
        F.when(stored.isNull(), "missing").otherwise("different").alias("finding"),
        F.array_compact(F.array(*mismatched_columns)).alias("differing"),
        "snapshot_id",
        "taken_at",
    )
