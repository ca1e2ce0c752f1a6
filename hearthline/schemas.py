"""Schemas for listings, users, messages and the input tables."""

from collections.abc import Iterable

LISTING_COLUMNS = (
    "price",
    "title",
    "link",
    "pictures",
    "floor_plan",
    "address",
    "bedrooms",
    "bathrooms",
    "receptions",
    "epc_rating",
    "tenure",
    "time_remaining_on_lease",
    "service_charge",
    "council_tax_band",
    "ground_rent",
)
VALUE_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "link")
TEXT_COLUMNS = tuple(name for name in LISTING_COLUMNS if name != "pictures")

# Listing columns extracted from a page's details block.
ATTRIBUTES = tuple(
    name
    for name in LISTING_COLUMNS
    if name not in ("title", "link", "pictures", "floor_plan")
)

USER_COLUMNS = (
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "phone",
    "registered_date",
    "picture",
)

# Fields that the user feed reads from the first result of a profile response.
PROFILE_DDL = """
    name struct<first: string, last: string>,
    gender string,
    location struct<
        street: struct<number: string, name: string>, city: string, state: string, country: string, postcode: string
    >,
    email string,
    login struct<username: string>,
    dob struct<date: string>,
    phone string,
    registered struct<date: string>,
    picture struct<medium: string>
"""

MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)


def listing_ddl(columns: Iterable[str] = LISTING_COLUMNS) -> str:
    """Return the DDL schema for the given listing columns: ``pictures`` is an array, the rest are strings."""
    return ", ".join(
        f"{name} {'array<string>' if name == 'pictures' else 'string'}"
        for name in columns
    )


def text_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema in which every given column is a string."""
    return ", ".join(f"`{name}` string" for name in columns)


# The first column of each table is its key, or part of its composite key.
TABLES = {
    "search_locations": "location_id bigint, slug string, place_name string",
    "crawl_runs": "run_id bigint, location_id bigint, started_at timestamp, finished_at timestamp",
    "search_pages": "search_id bigint, run_id bigint, page_num int, url string, fetched_at timestamp, html string",
    "detail_pages": "detail_id bigint, run_id bigint, url string, fetched_at timestamp, html string",
    "model_replies": (
        "detail_id bigint, attempt int, sent_at timestamp, latency_ms int, http_status int, "
        "failure string, body string"
    ),
    "listing_messages": (
        "msg_offset bigint, msg_partition int, topic string, msg_key binary, msg_value binary, "
        "msg_time timestamp, time_type int"
    ),
    "stored_listings": listing_ddl(("link", *VALUE_COLUMNS)),
    "snapshot_files": "snapshot_id bigint, location_id bigint, file_name string, file_text string",
    "user_responses": (
        "request_id bigint, feed_run_id bigint, run_started_at timestamp, requested_at timestamp, body string"
    ),
}
