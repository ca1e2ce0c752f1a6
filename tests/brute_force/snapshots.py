"""Reference implementations of the snapshot jobs, processing one file at a time."""

import re
from datetime import UTC, datetime
from itertools import pairwise

from hearthline.schemas import LISTING_COLUMNS
from tests.brute_force.common import (
    as_listing,
    to_stored_listing,
    group_by,
    select_fields,
    refusal,
    parse_json_strict,
)


def _parse_snapshot_time(name):
    match = re.search(
        r"(\d\d)-(\d\d)-(\d{4})_(\d\d)-(\d\d)-(\d\d)\.json\Z", name, re.ASCII
    )
    if not match:
        return None
    day, month, year, *time_parts = map(int, match.groups())
    try:
        return datetime(year, month, day, *time_parts, tzinfo=UTC)
    except ValueError:
        return None


def _iter_readable_files(tables):
    for file in tables["snapshot_files"]:
        elements = parse_json_strict(file["file_text"])
        if isinstance(elements, list) and all(
            isinstance(element, dict) for element in elements
        ):
            yield file | {
                "taken_at": _parse_snapshot_time(file["file_name"]),
                "records": list(map(as_listing, elements)),
            }


def _get_timestamped_files(tables):
    files = [file for file in _iter_readable_files(tables) if file["taken_at"]]
    return sorted(files, key=lambda file: (file["taken_at"], file["snapshot_id"]))


def snapshot_records(tables):
    for file in _iter_readable_files(tables):
        for position, record in enumerate(file["records"], 1):
            yield {
                "snapshot_id": file["snapshot_id"],
                "record_pos": position,
            } | select_fields(file, "location_id", "taken_at") | record


def snapshot_backfill(tables):
    return {
        record["link"]: to_stored_listing(record)
        | select_fields(file, "snapshot_id", "taken_at")
        for file in _get_timestamped_files(tables)
        for record in file["records"]
        if not refusal(record)
    }.values()


def snapshot_diff(tables):
    for location_id, files in group_by(
        _get_timestamped_files(tables), "location_id"
    ).items():
        for pair in pairwise(files):
            old_prices, new_prices = (
                {row["link"]: row["price"] for row in file["records"] if row["link"]}
                for file in pair
            )
            for link in {link for link, _ in old_prices.items() ^ new_prices.items()}:
                yield {
                    "snapshot_id": pair[1]["snapshot_id"],
                    "link": link,
                    "location_id": location_id,
                    "previous_id": pair[0]["snapshot_id"],
                    "change": (
                        "added"
                        if link not in old_prices
                        else "removed" if link not in new_prices else "repriced"
                    ),
                    "old_price": old_prices.get(link),
                    "new_price": new_prices.get(link),
                }


def store_snapshot_reconcile(tables):
    stored_by_link = {
        row["link"]: to_stored_listing(row) for row in tables["stored_listings"]
    }
    for row in snapshot_backfill(tables):
        stored = stored_by_link.get(row["link"])
        mismatched_columns = sorted(
            name for name in LISTING_COLUMNS if stored and stored[name] != row[name]
        )
        if mismatched_columns or not stored:
            finding = {
                "link": row["link"],
                "finding": "different" if stored else "missing",
                "differing": mismatched_columns,
            }
            yield finding | select_fields(row, "snapshot_id", "taken_at")
