"""Convert raw topic messages to listings: decode, validate, and keep the latest per link."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.functions.json_text import expand_scientific_notation
from hearthline.functions.listings import (
    MAX_LINK_BYTES,
    parse_listing,
    rejection_reason,
    finalise_listing,
    stored_pictures,
)
from hearthline.operators.ordered import SlicedWindow
from hearthline.operators.rows import (
    get_latest_per_key,
    with_computed_columns,
    with_struct_fields,
)
from hearthline.schemas import LISTING_COLUMNS, MESSAGE_ID, MESSAGE_ORDER, VALUE_COLUMNS


def normalize_json_numbers(
    df: DataFrame, json_text: Column, columns: Sequence[str]
) -> DataFrame:
    """Apply ``expand_scientific_notation`` to columns parsed from JSON, using a single expression for all of them."""
    if not columns:
        return df
    normalized = with_computed_columns(
        df,
        _plain=F.transform(
            F.array(*columns),
            lambda value: expand_scientific_notation(value, json_text),
        ),
    )
    return normalized.withColumns(
        {name: F.expr(f"_plain[{index}]") for index, name in enumerate(columns)}
    ).drop("_plain")


def with_listing_columns(
    df: DataFrame, json_text: Column, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Add listing columns parsed from JSON. Input that is not a JSON object yields nulls and never raises."""
    parsed = with_computed_columns(df, _parsed=parse_listing(json_text, columns))
    listings = with_struct_fields(
        parsed, finalise_listing(F.col("_parsed"), json_text, columns)
    ).drop("_parsed")
    return normalize_json_numbers(
        listings, json_text, [name for name in columns if name != "pictures"]
    )


def with_rejection_reason(listings: DataFrame) -> DataFrame:
    """Add ``reason``: why the store rejects the row, or null if it is valid."""
    return listings.withColumn(
        "reason", rejection_reason(F.col("link"), F.col("pictures"))
    )


def decode_messages(
    messages: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Add the requested listing columns and ``reason`` to every delivery in a batch or streaming DataFrame.

    ``link`` and ``pictures`` are always decoded, because validation depends on them.
    """
    required_columns = [
        name for name in LISTING_COLUMNS if name in ("link", "pictures", *columns)
    ]
    return with_rejection_reason(
        with_listing_columns(
            messages, F.col("msg_value").cast("string"), required_columns
        )
    )


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Return the rows with no rejection ``reason``, converted to the storage format."""
    accepted = listings.where(F.col("reason").isNull()).drop("reason")
    return accepted.withColumn("pictures", stored_pictures(F.col("pictures")))


def get_accepted_deliveries(
    messages: DataFrame, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Return the requested columns and the ordering columns of every accepted delivery, including redeliveries."""
    return filter_valid_listings(decode_messages(messages, columns)).select(
        *columns, *MESSAGE_ORDER
    )


def get_accepted_messages(
    messages: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    window: SlicedWindow | None = None,
) -> DataFrame:
    """Deduplicate the result of ``get_accepted_deliveries``. Later ``window`` scans need no further shuffle."""
    deliveries = get_accepted_deliveries(messages, columns)
    return deliveries.distinct() if window is None else window.distinct(deliveries)


def get_bitmap_position(id_column: str) -> tuple[Column, Column]:
    """Return an id's position in a bitmap as its 64-bit word index and a mask with only its bit set."""
    return F.shiftright(id_column, 6), F.expr(f"shiftleft(1L, int({id_column} & 63))")


def count_distinct_messages(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact number of ``messages`` per key, counting redelivered messages once.

    Offsets are dense, so each task packs them into 64-bit bitmap words, and only the words are shuffled.
    """
    word_index, bit_mask = get_bitmap_position("msg_offset")
    bitmap_words = deliveries.groupBy(*keys, "msg_partition", word_index).agg(
        F.bit_or(bit_mask).alias("seen")
    )
    return bitmap_words.groupBy(*keys).agg(F.sum(F.bit_count("seen")).alias("messages"))


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the distinct rejected messages with their rejection reason and raw payload."""
    rejected = decoded.where(F.col("reason").isNotNull())
    return rejected.select(*MESSAGE_ID, "msg_time", "reason", "msg_value").distinct()


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Add repaired listing columns to rejected messages. All are null if a message cannot be repaired.

    Null pictures are dropped, and an invalid link is replaced with the message key.
    """
    decoded = with_listing_columns(rejected, F.col("msg_value").cast("string"))

    def null_if_invalid(link: Column) -> Column:
        return F.when(F.octet_length(link).between(1, MAX_LINK_BYTES), link)

    link = F.coalesce(
        null_if_invalid(F.col("link")),
        null_if_invalid(F.try_validate_utf8(F.col("msg_key").cast("string"))),
    )
    repaired_columns = {
        "link": link,
        "pictures": stored_pictures(F.array_compact("pictures")),
    }
    listing = F.struct(
        *[
            repaired_columns.get(name, F.col(name)).alias(name)
            for name in LISTING_COLUMNS
        ]
    )
    has_values = F.greatest(*[F.col(name).isNotNull() for name in VALUE_COLUMNS])
    repaired = decoded.select(
        *rejected.columns,
        F.when(has_values & link.isNotNull(), listing).alias("_listing"),
    )
    return with_struct_fields(repaired, F.col("_listing")).drop("_listing")


def get_latest_listings(messages: DataFrame) -> DataFrame:
    """Return the latest accepted message per link. Validation runs first, so invalid messages never mask valid ones."""
    return get_latest_per_key(
        get_accepted_deliveries(messages), ["link"], MESSAGE_ORDER
    )
