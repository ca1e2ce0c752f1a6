"""Helpers for parsing JSON and listing text using only the standard library."""

import json
import math
import re
import string
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from hearthline.schemas import LISTING_COLUMNS

INVALID = object()
_QUOTED_STRING_RE = re.compile(
    r"""'((?:[^'\\]|\\.)*+)'|"((?:[^"\\]|\\.)*+)\"""", re.DOTALL
)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return groups


def deduplicate(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def select_fields(row, *names):
    return {name: row[name] for name in names}


def week_start(timestamp):
    return timestamp.date() - timedelta(days=timestamp.weekday())


def trim(text):
    return (text or "").strip(string.whitespace)


def lower(text):
    return "".join(char.lower() if char.isascii() else char for char in text)


def _reject_json_constant(name):
    raise ValueError(name)


def parse_json_strict(text):
    try:
        return json.loads(text, parse_constant=_reject_json_constant)
    except (TypeError, ValueError):
        return INVALID


def parse_json_lenient(payload):
    """Parse the JSON object at the start of the payload bytes, or return None if there is none."""

    def to_double_quoted(match):
        content = match[2] if match[1] is None else match[1]
        return (
            '"'
            + re.sub(
                r"""\\.|\"""",
                lambda token: {"\\'": "'", '"': '\\"'}.get(token[0], token[0]),
                content,
            )
            + '"'
        )

    text = _QUOTED_STRING_RE.sub(
        to_double_quoted, (payload or b"").decode(errors="replace")
    ).lstrip(" \t\r\n")
    try:
        parsed, _ = json.JSONDecoder(parse_constant=_reject_json_constant).raw_decode(
            text
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_listing(members):
    pictures = members.get("pictures")
    listing = {name: as_text(members.get(name)) for name in LISTING_COLUMNS}
    return listing | {
        "pictures": (
            [as_text(url) for url in pictures] if isinstance(pictures, list) else None
        )
    }


def refusal(listing):
    if listing["link"] is None:
        return "no_link"
    if listing["link"] == "":
        return "empty_link"
    if len(listing["link"].encode()) > 65_535:
        return "link_too_long"
    return "null_picture" if None in (listing["pictures"] or []) else None


def to_stored_listing(listing):
    return select_fields(listing, *LISTING_COLUMNS) | {
        "pictures": listing["pictures"] or None
    }


def parse_amount(text, multiplier=1):
    match = re.search(r"([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)([a-z]*)", lower(text or ""))
    if not match:
        return None
    amount = (
        Fraction(Decimal(match[1].replace(",", "")))
        * {"k": 10**3, "m": 10**6}.get(match[2], 1)
        * multiplier
    )
    rounded = math.floor(amount + Fraction(1, 2))
    return rounded if rounded <= 10**9 else None


def price(listing):
    return parse_amount(listing["price"]) or None


def extract_district(listing):
    last_token = re.split("[ ,]", trim(listing["address"]))[-1]
    return (
        last_token.upper()
        if re.fullmatch("[A-Za-z]{1,2}[0-9]{1,2}", last_token)
        else None
    )


def find_connected_components(images_by_link):
    """Return the connected components of links that share images, ignoring stock images."""
    edges_by_image = group_by(
        ((image, link) for link, images in images_by_link.items() for image in images),
        lambda edge: edge[0],
    )
    component_by_link = {link: {link} for link in images_by_link}
    for edges in edges_by_image.values():
        if len(edges) <= 20:
            merged = set().union(*(component_by_link[link] for _, link in edges))
            component_by_link.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in component_by_link.values()}
