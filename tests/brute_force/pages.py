"""Reference implementations of the page extraction jobs, using the standard library's HTML parser."""

import re
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser

from hearthline.schemas import ATTRIBUTES
from tests.brute_force.common import lower, select_fields

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}


class Element:
    def __init__(self, name, attributes, start, end):
        self.name = name
        self.attributes = attributes
        self.start = start
        self.end = end
        self.children = []

    def descendants(self):
        for child in self.children:
            yield child
            if isinstance(child, Element):
                yield from child.descendants()

    def all(self, name):
        return [
            node
            for node in self.descendants()
            if isinstance(node, Element) and node.name == name
        ]

    def first(self, name, attribute=None, value=None):
        return next(
            (
                node
                for node in self.all(name)
                if node.attributes.get(attribute) == value
            ),
            None,
        )

    def texts(self):
        return [node for node in self.descendants() if isinstance(node, str)]

    def pieces(self):
        return [
            fragment
            for text in self.texts()
            if (fragment := re.sub("[ \t\n\r\f\v\xa0]+", " ", text).strip(" "))
        ]


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.html = html
        self.open = [Element("", {}, 0, len(html))]
        self.in_text = False
        self.line_starts = [0] + [match.end() for match in re.finditer("\n", html)]
        self.feed(html)
        self.close()

    def here(self):
        line, column = self.getpos()
        return self.line_starts[line - 1] + column

    def handle_starttag(self, tag, attrs):
        element = Element(
            tag,
            {key: value or "" for key, value in reversed(attrs)},
            self.here(),
            len(self.html),
        )
        self.open[-1].children.append(element)
        self.in_text = False
        if tag not in VOID_ELEMENTS:
            self.open.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.in_text = False
        if any(element.name == tag for element in self.open):
            while (element := self.open.pop()).name != tag:
                element.end = self.here()
            element.end = self.html.index(">", self.here()) + 1

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.open[-1].name not in ("script", "style"):
            children = self.open[-1].children
            children.append(children.pop() + data if self.in_text else data)
            self.in_text = True


@cache
def tree(html):
    return TreeBuilder(html or "").open[0]


def container(page):
    return tree(page["html"]).first("div", "data-testid", "regular-listings")


def cards(page):
    divs = container(page).all("div") if container(page) else []
    parsed_cards = []
    for card in (
        div for div in divs if "dkr2t83" in div.attributes.get("class", "").split()
    ):
        title, address = (
            element and "".join(element.texts())
            for element in map(card.first, ("h2", "address"))
        )
        href = card.first("a") and card.first("a").attributes.get("href")
        fields = {
            "title": title,
            "address": address,
            "link": None if href is None else "https://listings.example" + href,
        }
        parsed_cards.append(
            {
                "card_pos": len(parsed_cards) + 1,
                **fields,
                "complete": None not in fields.values(),
            }
        )
    return parsed_cards


def root(page):
    return tree(page["html"]).first("div", "data-testid", "listing-details-page")


def gallery(page):
    return root(page) and root(page).first(
        "section", "aria-labelledby", "listing-gallery-heading"
    )


def block(page):
    return root(page) and root(page).first("div", "class", "_14bi3x331")


def thumbnail(page):
    return root(page) and root(page).first(
        "div", "data-testid", "floorplan-thumbnail-0"
    )


def block_markup(page):
    return block(page) and page["html"][block(page).start : block(page).end]


def sources(page):
    for picture in gallery(page).all("picture") if gallery(page) else []:
        for source in picture.all("source"):
            subtype = source.attributes.get("type", "").rpartition("/")[2]
            url = re.match("[^, ]*", source.attributes.get("srcset", ""))[0]
            yield {
                "subtype": subtype,
                "picture_url": url,
                "kept": subtype == "webp" and "1024" in url,
            }


def extract_media(page):
    def build_error_result(error):
        return {"pictures": None, "floor_plan": None, "error": error}

    if not gallery(page):
        return build_error_result(
            "load_failed"
            if page["html"] is None
            else "no_gallery" if root(page) else "no_root"
        )
    floor_plan = None
    if thumbnail(page):
        picture = thumbnail(page).first("picture")
        source = picture and picture.first("source")
        if not source or "srcset" not in source.attributes:
            return build_error_result("bad_floor_plan")
        floor_plan = source.attributes["srcset"].partition(" ")[0]
    return {
        "pictures": [image["picture_url"] for image in sources(page) if image["kept"]],
        "floor_plan": floor_plan,
        "error": None,
    }


def extract_rule_attributes(page):
    fragments, attributes = block(page).pieces(), {}
    if address := block(page).first("address"):
        attributes["address"] = " ".join(address.pieces())
    for prev_text, text, next_text in zip(
        ["", *fragments], fragments, [*fragments[1:], ""]
    ):
        if lower(text) == "poa" or (
            re.search("£[0-9]", text)
            and ":" not in text
            and not prev_text.endswith(":")
        ):
            attributes.setdefault("price", text)
        if lower(text) == "studio":
            attributes.setdefault("bedrooms", text)
        if match := re.fullmatch("([0-9]+) (bed|bath|reception)s?", lower(text)):
            attributes.setdefault(
                {"bed": "bedrooms", "bath": "bathrooms", "reception": "receptions"}[
                    match[2]
                ],
                match[1],
            )
        for name in ATTRIBUTES[5:]:
            if lower(text).startswith(name.replace("_", " ") + ":"):
                attributes.setdefault(
                    name, text[len(name) + 1 :].strip(" ") or next_text
                )
    return {name: attributes.get(name, "") for name in ATTRIBUTES}


def search_cards(tables):
    return [
        {
            "search_id": page["search_id"],
            "card_pos": 0,
            **select_fields(page, "run_id", "page_num"),
            **card,
        }
        for page in tables["search_pages"]
        for card in cards(page)
    ]


def gallery_sources(tables):
    return [
        {"detail_id": page["detail_id"], "source_pos": position, **source}
        for page in tables["detail_pages"]
        for position, source in enumerate(sources(page), 1)
    ]


def detail_page_media(tables):
    return [
        select_fields(page, "detail_id", "run_id", "url") | extract_media(page)
        for page in tables["detail_pages"]
    ]


def details_blocks(tables):
    return [
        {
            "detail_id": page["detail_id"],
            "details_html": block_markup(page),
            "pieces": block(page) and block(page).pieces(),
        }
        for page in tables["detail_pages"]
        if root(page)
    ]


def attributes_by_rules(tables):
    return [
        select_fields(page, "detail_id") | extract_rule_attributes(page)
        for page in tables["detail_pages"]
        if block(page)
    ]


def selector_drift_daily(tables):
    attempts, matches = Counter(), Counter()
    for table, parent_selector, child_selectors in (
        ("search_pages", container, {"card": cards}),
        (
            "detail_pages",
            root,
            {"gallery": gallery, "block": block, "thumbnail": thumbnail},
        ),
    ):
        for page in (page for page in tables[table] if page["html"] is not None):
            for name, selector in (
                {parent_selector.__name__: parent_selector}
                | (child_selectors if parent_selector(page) else {})
            ).items():
                attempts[page["fetched_at"].date(), name] += 1
                matches[page["fetched_at"].date(), name] += bool(selector(page))
    for (day, name), count in attempts.items():
        lookback_keys = [(day - timedelta(days=lag), name) for lag in range(1, 8)]
        rate = Fraction(matches[day, name], count)
        prior_attempts = sum(attempts[key] for key in lookback_keys)
        prior_rate = (
            Fraction(sum(matches[key] for key in lookback_keys), prior_attempts)
            if prior_attempts
            else None
        )
        yield {
            "day": day,
            "selector": name,
            "tried": count,
            "found": matches[day, name],
            "rate": float(rate),
            "prior_rate": None if prior_rate is None else float(prior_rate),
            "alert": prior_rate is not None and rate < prior_rate * Fraction(9, 10),
        }
