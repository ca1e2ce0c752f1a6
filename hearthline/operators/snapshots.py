"""Parse the JSON array snapshots saved by previous crawl runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import json_elements, strict_json
from hearthline.functions.times import snapshot_time
from hearthline.operators.messages import (
    filter_valid_listings,
    with_listing_columns,
    with_rejection_reason,
)
from hearthline.operators.rows import get_latest_per_key, with_computed_columns
from hearthline.schemas import LISTING_COLUMNS


def parse_snapshots(files_df: DataFrame) -> DataFrame:
    """Add ``taken_at`` (null if the file name has no valid timestamp) and ``elements`` (null if unreadable).

    A file is readable if it is a strict JSON array containing only objects. Truncated files yield no records.
    """
    validated_df = with_computed_columns(
        files_df, compact=strict_json(F.col("file_text"))
    )
    # Parsing the elements as structs fails or produces a null unless every element is an object.
    objects = F.from_json("compact", "array<struct<link: string>>")
    is_readable = F.col("compact").startswith("[") & F.forall(
        objects, lambda element: element.isNotNull()
    )
    return with_computed_columns(
        validated_df,
        taken_at=snapshot_time(F.col("file_name")),
        elements=F.when(is_readable, json_elements(F.col("compact"))),
    ).drop("compact")


def explode_records(
    snapshots_df: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Explode readable files into one row per record, with a 1-based ``record_pos`` and the file's other columns."""
    elements_df = snapshots_df.select(
        "*", F.posexplode("elements").alias("index", "element")
    )
    records_df = with_listing_columns(
        elements_df.drop("file_text", "elements"), F.col("element"), columns
    )
    return records_df.withColumn("record_pos", F.col("index") + 1).drop(
        "index", "element"
    )


def get_timestamped_records(snapshots_df: DataFrame) -> DataFrame:
    """Return records from timestamped files, with a ``reason`` for any that the store would reject."""
    return with_rejection_reason(
        explode_records(snapshots_df.where(F.col("taken_at").isNotNull()))
    )


def get_latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest valid record for each link by snapshot timestamp."""
    valid_df = filter_valid_listings(records_df).select(
        *LISTING_COLUMNS, "snapshot_id", "taken_at", "record_pos"
    )
    return get_latest_per_key(
        valid_df, ["link"], ["taken_at", "snapshot_id", "record_pos"]
    ).drop("record_pos")


def find_invalid_files(snapshots_df: DataFrame, need_time: bool) -> DataFrame:
    """Return files that are 'unreadable' or, if ``need_time`` is set, 'undated'."""
    is_undated = F.col("taken_at").isNull() & F.lit(need_time)
    reason = F.when(F.col("elements").isNull(), "unreadable").when(
        is_undated, "undated"
    )
    return snapshots_df.where(reason.isNotNull()).select(
        "snapshot_id", "location_id", "file_name", reason.alias("reason")
    )
