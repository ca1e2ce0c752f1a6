"""Crawl run snapshots on disk: one line of UTF-8 JSON per finished run, with its listings in crawl order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.listings import listing_json
from hearthline.functions.times import snapshot_name, utc_day
from hearthline.operators.rows import get_latest_per_key, with_struct_fields
from hearthline.schemas import listing_ddl
from hearthline.sources.folders import (
    children,
    create_once,
    create_empty_df,
    read_batches,
)

_SNAPSHOT_DDL = (
    f"run_id bigint, snapshot_name string, listings array<struct<{listing_ddl()}>>"
)


def save_snapshots(
    runs: DataFrame, records: DataFrame, folder: str, version: int | None = None
) -> None:
    """Write each finished run's snapshot as one JSON line under ``folder/save=N/month=DATE``.

    Runs share files, so the file count scales with data size and months covered rather than with the run count. A run
    without records gets an empty array; each run covers only a few planned pages, so lines stay small. Each call
    writes a new ``save`` partition: saving a run again supersedes its earlier snapshot without modifying other files.
    Passing a ``version`` that already exists does nothing.
    """
    spark = runs.sparkSession
    json_with_seq = F.struct("seq", listing_json(F.col("extras")).alias("text"))
    run_listings = records.groupBy("run_id").agg(
        F.sort_array(F.collect_list(json_with_seq))["text"].alias("texts")
    )
    finished = runs.dropna(subset="finished_at").join(run_listings, "run_id", "left")
    finished_at = F.col("finished_at")
    fields = "run_id", snapshot_name(finished_at), F.concat_ws(",", "texts")
    line = F.format_string(
        '{"run_id":%s,"snapshot_name":"%s","listings":[%s]}', *fields
    )
    month = F.trunc(utc_day(finished_at), "month").alias("month")
    lines = finished.select(line.alias("value"), month).hint("rebalance", "month")
    if version is None:
        version = (
            max(
                (int(name.removeprefix("save=")) for name in children(spark, folder)),
                default=-1,
            )
            + 1
        )
    create_once(
        spark, f"{folder}/save={version}", lines.write.partitionBy("month").text
    )


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read each run's latest snapshot: ``run_id``, ``snapshot_name`` and the ``listings`` array."""
    lines = spark.read.text(folder)
    if "save" not in lines.columns:
        return create_empty_df(spark, _SNAPSHOT_DDL)
    snapshots = with_struct_fields(lines, F.from_json("value", _SNAPSHOT_DDL)).drop(
        "value"
    )
    return get_latest_per_key(snapshots, ["run_id"], ["save"]).drop("save")


def import_snapshot_files(
    spark: SparkSession, folder: str, location_id: int, table_dir: str
) -> None:
    """Append a location's standalone ``*.json`` snapshots to a ``snapshot_files`` table, skipping existing ones."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json").select(
        F.xxhash64(F.lit(location_id), "_metadata.file_name").alias("snapshot_id"),
        F.lit(location_id).cast("bigint").alias("location_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("file_text"),
    )
    existing_ids = read_batches(spark, table_dir, "snapshot_id bigint")
    files.join(existing_ids, "snapshot_id", "left_anti").write.mode("append").parquet(
        table_dir
    )
