"""Reference implementations of the listing topic jobs, processing one message at a time."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, time, timedelta
from itertools import pairwise
from statistics import median

import numpy as np

from hearthline.schemas import LISTING_COLUMNS, VALUE_COLUMNS
from tests.brute_force.common import (
    as_listing,
    to_stored_listing,
    find_connected_components,
    extract_district,
    group_by,
    week_start,
    deduplicate,
    select_fields,
    price,
    refusal,
    parse_json_lenient,
)

WEEK = timedelta(days=7)
FORTNIGHT = timedelta(days=14)
ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "msg_time")


def message_order(message):
    return message["msg_time"], message["msg_partition"], message["msg_offset"]


def deliveries(tables):
    return [
        row | as_listing(parse_json_lenient(row["msg_value"]) or {})
        for row in tables["listing_messages"]
    ]


def messages(tables):
    return sorted(
        deduplicate(deliveries(tables), "msg_partition", "msg_offset"),
        key=message_order,
    )


def accepted(tables):
    return [
        message | to_stored_listing(message)
        for message in messages(tables)
        if not refusal(message)
    ]


def get_link_histories(tables):
    return group_by(accepted(tables), "link")


def get_priced_histories(tables):
    return group_by(filter(price, accepted(tables)), "link")


def _get_stored_by_link(tables):
    return {
        row["link"]: select_fields(row, *LISTING_COLUMNS)
        for row in tables["stored_listings"]
    }


def listing_messages_decode(tables):
    return [
        select_fields(message, *ENVELOPE_COLUMNS, *LISTING_COLUMNS)
        for message in messages(tables)
    ]


def listing_message_rejects(tables):
    for message in filter(refusal, messages(tables)):
        yield select_fields(message, *ENVELOPE_COLUMNS) | {
            "reason": refusal(message),
            "msg_value": message["msg_value"],
        }


def listing_consumer(tables):
    return [
        to_stored_listing(history[-1])
        for history in get_link_histories(tables).values()
    ]


def listing_consumer_replay(tables):
    return (
        _get_stored_by_link(tables)
        | {row["link"]: row for row in listing_consumer(tables)}
    ).values()


def listing_consumer_resume(tables):
    stored_link_counts = Counter(
        history[-1]["msg_partition"] for history in get_link_histories(tables).values()
    )
    for partition, rows in group_by(deliveries(tables), "msg_partition").items():
        rejected_count = len(list(filter(refusal, rows)))
        yield {
            "msg_partition": partition,
            "deliveries": len(rows),
            "accepted": len(rows) - rejected_count,
            "refused": rejected_count,
            "last_offset": max(row["msg_offset"] for row in rows),
            "stored_links": stored_link_counts[partition],
        }


def listing_store_merge(tables):
    stored_by_link = _get_stored_by_link(tables)
    for row in listing_consumer(tables):
        existing = stored_by_link.pop(row["link"], None)
        yield row | {
            "action": (
                "inserted"
                if existing is None
                else "unchanged" if existing == row else "updated"
            )
        }
    yield from (row | {"action": "untouched"} for row in stored_by_link.values())


def message_schema_drift(tables):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    field_counts, weekly_totals = Counter(), Counter()
    for message in messages(tables):
        if (payload := parse_json_lenient(message["msg_value"])) is not None:
            week = week_start(message["msg_time"])
            weekly_totals[week] += 1
            field_counts.update(
                (week, field, json_types.get(type(value), "null"))
                for field, value in payload.items()
            )
    for (week, field, json_type), count in field_counts.items():
        yield {
            "week": week,
            "field": field,
            "json_type": json_type,
            "messages": count,
            "share": count / weekly_totals[week],
            "expected": field in LISTING_COLUMNS
            and json_type in ("null", "array" if field == "pictures" else "string"),
        }


def listing_versions(tables):
    for history in get_link_histories(tables).values():
        versions = []
        for message in history:
            if not versions or to_stored_listing(versions[-1]) != to_stored_listing(
                message
            ):
                if versions:
                    versions[-1]["valid_to"] = message["msg_time"]
                validity = {
                    "version": len(versions) + 1,
                    "valid_from": message["msg_time"],
                    "valid_to": None,
                }
                versions.append(to_stored_listing(message) | validity | {"messages": 0})
            versions[-1]["messages"] += 1
        yield from versions


def listing_field_changes(tables):
    for history in get_link_histories(tables).values():
        flattened = [
            message
            | {"pictures": message["pictures"] and " ".join(message["pictures"])}
            for message in history
        ]
        for old, new in pairwise(flattened):
            for field in (name for name in LISTING_COLUMNS if old[name] != new[name]):
                yield select_fields(new, "msg_partition", "msg_offset") | {
                    "field": field,
                    **select_fields(new, "link", "msg_time"),
                    "old_value": old[field],
                    "new_value": new[field],
                    "kind": (
                        "erased"
                        if not new[field]
                        else "changed" if old[field] else "filled"
                    ),
                }


def listing_best_known(tables):
    for history in group_by(
        tables["stored_listings"] + accepted(tables), "link"
    ).values():
        last_non_empty = {
            name: next((row[name] for row in reversed(history) if row[name]), None)
            for name in LISTING_COLUMNS
        }
        yield last_non_empty | {
            "repaired": sum(
                bool(last_non_empty[name]) and not history[-1][name]
                for name in VALUE_COLUMNS
            )
        }


def price_changes(tables):
    for link, history in get_priced_histories(tables).items():
        price_versions = history[:1] + [
            new for old, new in pairwise(history) if price(old) != price(new)
        ]
        for change_no, (old, new) in enumerate(pairwise(price_versions), 1):
            yield {
                "link": link,
                "change_no": change_no,
                "changed_at": new["msg_time"],
                "old_gbp": price(old),
                "new_gbp": price(new),
                "change_ratio": (price(new) - price(old)) / price(old),
                "days_at_old": (new["msg_time"] - old["msg_time"]).days,
            }


def weekly_market_stock(tables):
    active_listings = defaultdict(list)
    for history in get_link_histories(tables).values():
        for day in {
            week_start(message["msg_time"]) + weeks * WEEK
            for message in history
            for weeks in range(4)
        }:
            cutoff = datetime.combine(day, time(), UTC)
            recent = [
                message
                for message in history
                if cutoff - FORTNIGHT <= message["msg_time"] < cutoff
            ]
            if recent and extract_district(recent[-1]):
                active_listings[day, extract_district(recent[-1])].append(
                    (price(recent[-1]), cutoff - history[0]["msg_time"] <= WEEK)
                )
    for (day, district), listings in active_listings.items():
        prices = [gbp for gbp, _ in listings if gbp]
        yield {
            "cutoff": day,
            "district": district,
            "listings": len(listings),
            "new_listings": sum(is_new for _, is_new in listings),
            "median_gbp": float(median(prices)) if prices else None,
        }


def repeat_price_index(tables):
    pairs = []
    for history in get_priced_histories(tables).values():
        weekly_prices = {
            week_start(message["msg_time"]): price(message) for message in history
        }
        pairs += [
            (t0, t1, math.log(p1 / p0))
            for (t0, p0), (t1, p1) in pairwise(weekly_prices.items())
            if max(p0, p1) <= 2 * min(p0, p1)
        ]
    pair_counts = Counter(week for pair in pairs for week in pair[:2])
    weeks = sorted(pair_counts)
    connected_weeks = set(weeks[:1])
    for _ in weeks:
        connected_weeks |= {
            week
            for pair in pairs
            if connected_weeks.intersection(pair[:2])
            for week in pair[:2]
        }
    if pairs:
        design_matrix = [
            [(week == later) - (week == earlier) for week in weeks[1:]]
            for earlier, later, _ in pairs
        ]
        log_levels = [
            0,
            *np.linalg.lstsq(
                np.array(design_matrix), [log_return for *_, log_return in pairs]
            )[0],
        ]
        for week, log_level in zip(weeks, log_levels):
            yield {
                "week": week,
                "pairs": pair_counts[week],
                "price_index": (
                    100 * math.exp(log_level) if week in connected_weeks else None
                ),
            }


def property_time_on_market(tables):
    histories = get_link_histories(tables)
    pictures = {
        link: {url for row in rows for url in row["pictures"] or [] if url}
        for link, rows in histories.items()
    }
    for links in find_connected_components(pictures):
        history = sorted(
            (message for link in links for message in histories[link]),
            key=message_order,
        )
        prices = [price(message) for message in history if price(message)] or [None]
        yield {
            "home_link": min(links),
            "links": len(links),
            "first_seen": history[0]["msg_time"],
            "last_seen": history[-1]["msg_time"],
            "days_on_market": (history[-1]["msg_time"] - history[0]["msg_time"]).days,
            "first_gbp": prices[0],
            "last_gbp": prices[-1],
        }


def stream_ingest_hourly(tables):
    rows_by_hour = group_by(
        messages(tables),
        lambda row: row["msg_time"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in rows_by_hour.items():
        valid_rows = [row for row in rows if not refusal(row)]
        yield {
            "hour_start": hour,
            "messages": len(rows),
            "accepted": len(valid_rows),
            "refused": len(rows) - len(valid_rows),
            "without_price": sum(not row["price"] for row in valid_rows),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in rows),
        }


def stream_new_listings(tables):
    stored_by_link = _get_stored_by_link(tables)
    for link, (first, *_) in get_link_histories(tables).items():
        if link not in stored_by_link:
            yield {"link": link, "first_seen": first["msg_time"]} | select_fields(
                first, "title", "address", "price"
            )


def stream_price_drops(tables):
    for link, history in get_priced_histories(tables).items():
        peak = max(history, key=price)
        current = history[-1]
        if 20 * price(current) <= 19 * price(peak):
            yield {
                "link": link,
                "peak_gbp": price(peak),
                "peak_at": peak["msg_time"],
                "current_gbp": price(current),
                "current_at": current["msg_time"],
                "drop_ratio": (price(peak) - price(current)) / price(peak),
            }


def stream_market_spells(tables):
    for link, history in get_link_histories(tables).items():
        sessions = []
        for event_time in (message["msg_time"] for message in history):
            if not sessions or event_time - sessions[-1][-1] > FORTNIGHT:
                sessions.append([])
            sessions[-1].append(event_time)
        for session in sessions:
            yield {
                "link": link,
                "first_seen": session[0],
                "last_seen": session[-1],
                "messages": len(session),
            }


def stream_district_prices(tables):
    for district, rows in group_by(
        listing_consumer(tables), lambda row: extract_district(row) or "unknown"
    ).items():
        prices = [price(row) for row in rows if price(row)]
        mean = sum(prices) / len(prices) if prices else None
        yield {
            "district": district,
            "listings": len(rows),
            "priced": len(prices),
            "total_gbp": sum(prices),
            "mean_gbp": mean,
        }


def _parse_valid_listing(message):
    link = message["link"]
    if refusal(message) != "null_picture":
        key = message["msg_key"] or b""
        link = key.decode() if key.decode(errors="ignore").encode() == key else None
    pictures = [url for url in message["pictures"] or [] if url is not None]
    listing = to_stored_listing(message | {"link": link, "pictures": pictures})
    return (
        None
        if refusal(listing) or all(message[name] is None for name in VALUE_COLUMNS)
        else listing
    )


def quarantine_redrive(tables):
    repaired = [
        (message, _parse_valid_listing(message) if refusal(message) else message)
        for message in messages(tables)
    ]
    latest_by_link = {
        listing["link"]: message for message, listing in repaired if listing
    }
    for message, listing in repaired:
        if refusal(message):
            outcome = (
                "unrepairable"
                if not listing
                else (
                    "stored"
                    if latest_by_link[listing["link"]] is message
                    else "superseded"
                )
            )
            result = {"reason": refusal(message), "outcome": outcome}
            yield select_fields(message, "msg_partition", "msg_offset") | result | (
                listing or dict.fromkeys(LISTING_COLUMNS)
            )
