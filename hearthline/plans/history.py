"""Rebuild listing history from the topic, since the store keeps only the latest state.

Messages are ordered by time, then partition, then offset. Each link's messages are either aggregated or scanned
in slices, so a hot key is never processed by a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions.listings import stored_pictures
from hearthline.functions.text import empty_as_null, is_non_empty
from hearthline.functions.times import utc_week, whole_days_between
from hearthline.operators.enrich import delivery_facts, priced_deliveries
from hearthline.operators.messages import get_accepted_deliveries, get_accepted_messages
from hearthline.operators.ordered import (
    SlicedWindow,
    lead_row,
    group_size,
    position,
    lag_row,
)
from hearthline.operators.price_index import fit_repeat_index
from hearthline.operators.quantiles import Quantile, Tally, weighted_count_if
from hearthline.operators.rows import get_latest_per_key
from hearthline.plans.inputs import read_messages, read_store
from hearthline.schemas import LISTING_COLUMNS, MESSAGE_ID, MESSAGE_ORDER, VALUE_COLUMNS
from hearthline.sources.folders import resolve_job_folder, save_table


def _prepare_link_histories(deliveries: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return a stored topic's accepted messages and a sliced window partitioned by link, in message order."""
    row_id_cols = ["file_name", "row_index"]
    with_row_ids = deliveries.select(
        "*", *[f"_metadata.{name}" for name in row_id_cols]
    )
    window = SlicedWindow.fit(
        get_accepted_deliveries(with_row_ids, ["link", *row_id_cols]),
        ["link"],
        MESSAGE_ORDER,
        copy_id=row_id_cols,
    )
    return get_accepted_messages(deliveries, window=window), window


def listing_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save every version of each listing with its validity interval (SCD Type 2)."""
    messages, window = _prepare_link_histories(read_messages(spark, data_dir))
    with_previous = window.scan(
        messages,
        before=lag_row(*VALUE_COLUMNS),
        place=position(),
        link_messages=group_size(),
    )
    version_starts = with_previous.where(
        ~F.col("before").eqNullSafe(F.struct(*VALUE_COLUMNS))
    ).drop("before")
    version_starts = version_starts.withColumn(
        "remaining", F.col("link_messages") - F.col("place") + 1
    )
    versions = window.scan(
        version_starts, version=position(), after=lead_row("msg_time", "remaining")
    ).select(
        *LISTING_COLUMNS,
        F.col("version").cast("int"),
        F.col("msg_time").alias("valid_from"),
        F.col("after.msg_time").alias("valid_to"),
        (F.col("remaining") - F.coalesce("after.remaining", F.lit(0))).alias(
            "messages"
        ),
    )
    return save_table(
        versions, f"{resolve_job_folder(spark, 'listing_versions', out_dir)}/versions"
    )


def listing_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed for the store: one row per message and changed field, with the old and new values."""
    messages, window = _prepare_link_histories(read_messages(spark, data_dir))
    stringified = messages.withColumn("pictures", F.array_join("pictures", " "))
    with_previous = window.scan(stringified, before=lag_row(*VALUE_COLUMNS))
    changed_rows = with_previous.where(F.col("before") != F.struct(*VALUE_COLUMNS))
    stack_args = [
        arg
        for name in VALUE_COLUMNS
        for arg in (F.lit(name), F.col("before")[name], F.col(name))
    ]
    fields = changed_rows.select(
        "*",
        F.stack(F.lit(len(VALUE_COLUMNS)), *stack_args).alias(
            "field", "old_value", "new_value"
        ),
    )
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(~is_non_empty(new_value), "erased")
        .when(~is_non_empty(old_value), "filled")
        .otherwise("changed")
    )
    changes = fields.where(~old_value.eqNullSafe(new_value))
    return changes.select(
        *MESSAGE_ID,
        "field",
        "link",
        "msg_time",
        old_value,
        new_value,
        change_type.alias("kind"),
    )


def _count_non_null_values() -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in VALUE_COLUMNS)


def listing_best_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest non-empty value per field, restoring values erased by failed model calls."""
    stored = read_store(spark, data_dir)
    # Stored rows have null ordering columns, so they sort before every message.
    records = get_accepted_deliveries(read_messages(spark, data_dir)).unionByName(
        stored, allowMissingColumns=True
    )
    cleaned_cols = {
        name: (stored_pictures if name == "pictures" else empty_as_null)(F.col(name))
        for name in VALUE_COLUMNS
    }
    sort_key = F.col("order")
    latest_values = (
        records.withColumns({**cleaned_cols, "order": F.struct(*MESSAGE_ORDER)})
        .groupBy("link")
        .agg(
            *[
                F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
                for name in VALUE_COLUMNS
            ],
            F.max_by(_count_non_null_values(), sort_key).alias("known_in_last"),
        )
    )
    return latest_values.select(
        *LISTING_COLUMNS,
        (_count_non_null_values() - F.col("known_in_last")).alias("repaired"),
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in a listing's asking price, with its relative size and the days spent at the old price."""
    priced = priced_deliveries(read_messages(spark, data_dir)).distinct()
    window = SlicedWindow.fit(priced, ["link"], MESSAGE_ORDER)
    old_price = F.col("before.price_gbp")
    new_price = F.col("price_gbp")
    price_starts = (
        window.scan(priced, before=lag_row("price_gbp"))
        .where(~old_price.eqNullSafe(new_price))
        .drop("before")
    )
    changes = window.scan(
        price_starts, before=lag_row("price_gbp", "msg_time"), place=position()
    ).where(old_price.isNotNull())
    return changes.select(
        "link",
        (F.col("place") - 1).cast("int").alias("change_no"),
        F.col("msg_time").alias("changed_at"),
        old_price.alias("old_gbp"),
        new_price.alias("new_gbp"),
        ((new_price - old_price) / old_price).alias("change_ratio"),
        whole_days_between(F.col("before.msg_time"), F.col("msg_time")).alias(
            "days_at_old"
        ),
    )


def _get_latest_per_week(deliveries: DataFrame) -> DataFrame:
    """Return the latest row per link and ``week``, which bounds any per-link window by the number of weeks."""
    return get_latest_per_key(
        deliveries.withColumn("week", utc_week(F.col("msg_time"))),
        ["link", "week"],
        MESSAGE_ORDER,
    )


def weekly_market_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report market inventory by district as of every Monday, using the listings seen in the previous two weeks."""
    weekly_latest = _get_latest_per_week(
        delivery_facts(read_messages(spark, data_dir), "district", "price_gbp")
    )
    window = Window.partitionBy("link").orderBy("week")
    is_first_week = F.lag("week").over(window).isNull()
    next_week = F.lead("week").over(window)
    with_next_week = weekly_latest.withColumns(
        {"first": is_first_week, "next_week": next_week}
    )
    # A week's latest message applies to the next Monday, and to the one after unless a newer message supersedes it.
    next_monday = F.date_add("week", 7)
    cutoffs = F.when(F.col("next_week") == next_monday, F.array(next_monday)).otherwise(
        F.array(next_monday, F.date_add("week", 14))
    )
    active_listings = with_next_week.where(F.col("district").isNotNull()).withColumn(
        "cutoff", F.explode(cutoffs)
    )
    is_new = F.col("first") & (F.col("cutoff") == next_monday)
    return Tally.of(
        active_listings.select(
            "cutoff", "district", "price_gbp", is_new.alias("is_new")
        )
    ).aggregate(
        ["cutoff", "district"],
        {
            "listings": F.sum("n"),
            "new_listings": weighted_count_if(F.col("is_new")),
            "median_gbp": Quantile("price_gbp"),
        },
    )


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weekly asking-price index from repeat observations, controlling for changes in the property mix."""
    weekly_latest = _get_latest_per_week(
        priced_deliveries(read_messages(spark, data_dir))
    )
    window = Window.partitionBy("link").orderBy("week")
    pairs = weekly_latest.withColumn(
        "later", F.lead(F.struct("week", "price_gbp")).over(window)
    )
    earlier_price = F.col("price_gbp")
    later_price = F.col("later.price_gbp")
    valid_pairs = pairs.where(
        (later_price <= 2 * earlier_price) & (earlier_price <= 2 * later_price)
    )
    log_growth = F.log(later_price / earlier_price).alias("growth")
    return fit_repeat_index(
        valid_pairs.select("week", F.col("later.week").alias("later_week"), log_growth)
    )
