"""Reference implementations of the archival and iterative store jobs. Other store jobs are checked against their SQL."""

import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from statistics import median

from hearthline.schemas import LISTING_COLUMNS
from tests.brute_force import pages, snapshots, topic
from tests.brute_force.common import (
    find_connected_components,
    extract_district,
    group_by,
    lower,
    select_fields,
    price,
    trim,
)

PROPERTY_TYPES = (
    "semi-detached",
    "detached",
    "terraced",
    "bungalow",
    "maisonette",
    "studio",
    "flat",
    "land",
)


def _extract_factors(listing):
    bedrooms = lower(trim(listing["bedrooms"]))
    digits = "0" if bedrooms == "studio" else re.match("[0-9]*", bedrooms)[0]
    return {
        "district": extract_district(listing),
        "beds": str(int(digits)) if len(digits) in (1, 2) else None,
        "property_type": next(
            (
                keyword
                for keyword in PROPERTY_TYPES
                if keyword in lower(listing["title"] or "")
            ),
            None,
        ),
    }


def district_price_levels(tables):
    listings = [
        _extract_factors(row) | {"price": price(row)}
        for row in tables["stored_listings"]
    ]
    listings = [listing for listing in listings if None not in listing.values()]
    levels = {
        factor: group_by(listings, factor)
        for factor in ("district", "beds", "property_type")
    }
    effects = defaultdict(float)
    for factor in list(levels) * 10:
        for level, level_listings in levels[factor].items():
            effects[factor, level] = median(
                math.log(listing["price"])
                - sum(
                    effects[other, listing[other]]
                    for other in levels
                    if other != factor
                )
                for listing in level_listings
            )
    for (factor, level), effect in effects.items():
        yield {
            "factor": factor,
            "level": level,
            "listings": len(levels[factor][level]),
            "multiplier": math.exp(effect),
        }


def duplicate_property_groups(tables):
    images_by_link = {
        row["link"]: {*(row["pictures"] or []), row["floor_plan"]} - {None, ""}
        for row in tables["stored_listings"]
    }
    for links in find_connected_components(images_by_link):
        yield from (
            {"link": link, "group_link": min(links), "group_size": len(links)}
            for link in links
        )


def stale_listing_archive(tables):
    observations = [
        (message["msg_time"], message["link"]) for message in topic.accepted(tables)
    ]
    observations += [
        (page["fetched_at"], card["link"])
        for page in tables["search_pages"]
        for card in pages.cards(page)
    ]
    observations += [
        (row["taken_at"], row["link"])
        for row in snapshots.snapshot_records(tables)
        if row["taken_at"]
    ]
    last_seen_by_link = {
        link: seen_at
        for seen_at, link in sorted(
            observations, key=lambda observation: observation[0]
        )
    }
    for listing in tables["stored_listings"]:
        last_seen = last_seen_by_link.get(listing["link"])
        destination = (
            "store"
            if last_seen and last_seen >= datetime(2024, 8, 1, tzinfo=UTC)
            else "archive"
        )
        yield select_fields(listing, *LISTING_COLUMNS) | {
            "last_seen": last_seen,
            "held_in": destination,
        }
