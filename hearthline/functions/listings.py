"""Serialise and parse listing messages, and validate listings for the store."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.json_text import (
    LENIENT_JSON_OPTIONS,
    CORRUPT_RECORD_COLUMN,
    append_members,
)
from hearthline.schemas import LISTING_COLUMNS, listing_ddl, text_ddl

MAX_LINK_BYTES = 65_535


def listing_json(extras: Column | None = None) -> Column:
    """Serialise the row's non-null listing columns, followed by the members in ``extras``, as a JSON object."""
    listing = F.to_json(F.struct(*LISTING_COLUMNS), {"ignoreNullFields": "true"})
    return listing if extras is None else append_members(listing, extras)


def decode_message(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid bytes with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_listing(text: Column, columns: Sequence[str] = LISTING_COLUMNS) -> Column:
    """Run the first parsing pass on a JSON listing. Pass the result to ``finalise_listing``."""
    return F.from_json(
        text,
        f"{listing_ddl(columns)}, {CORRUPT_RECORD_COLUMN} string",
        LENIENT_JSON_OPTIONS,
    )


def finalise_listing(
    parsed: Column, text: Column, columns: Sequence[str] = LISTING_COLUMNS
) -> Column:
    """Build the listing struct from the ``parse_listing`` result, or return null if the text is not a JSON object.

    Spark marks both malformed JSON and a non-array ``pictures`` value as corrupt, and may return partial results for
    either. The few corrupt records are reparsed with an all-string schema, which fails only for malformed JSON.
    """
    reparsed = F.from_json(
        text, text_ddl([*columns, CORRUPT_RECORD_COLUMN]), LENIENT_JSON_OPTIONS
    )

    def recover_field(name: str) -> Column:
        return (
            F.when(reparsed[name].startswith("["), parsed[name])
            if name == "pictures"
            else parsed[name]
        )

    return F.when(
        parsed[CORRUPT_RECORD_COLUMN].isNull(), parsed.dropFields(CORRUPT_RECORD_COLUMN)
    ).when(
        reparsed[CORRUPT_RECORD_COLUMN].isNull(),
        F.struct(*[recover_field(name).alias(name) for name in columns]),
    )


def rejection_reason(link: Column, pictures: Column) -> Column:
    """Return the reason a listing fails the store's validation, or null if it is valid."""
    return (
        F.when(link.isNull(), "no_link")
        .when(link == "", "empty_link")
        .when(F.octet_length(link) > MAX_LINK_BYTES, "link_too_long")
        .when(F.exists(pictures, lambda url: url.isNull()), "null_picture")
    )


def stored_pictures(pictures: Column) -> Column:
    """Convert an empty pictures array to null, matching how the store represents it."""
    return F.when(F.size(pictures) > 0, pictures)
