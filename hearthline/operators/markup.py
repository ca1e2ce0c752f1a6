"""Parse a single search page or detail page. This is the only per-page Python code; Spark does the rest.

Parsing is lenient: names are case-insensitive; comments, scripts and styles yield no elements or text; an end tag
closes the nearest open element of that name and everything opened since; end of input closes the rest.
"""

import re
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5

# A tag's attributes end at the first ">" outside a quoted value.
_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+"""
_TAG_RE = re.compile(
    rf"""(<(?: ((?i:script|style))(?=[\s/>]){_TAG_BODY_PATTERN}> .*?                    # a whole script or style,
               (?:</(?i:\2)(?:[\s/][^>]*+)?>|\Z)                                 # up to its end tag
             | (/?[a-zA-Z][^\s/>]*+)(?:>|{_TAG_BODY_PATTERN}>)                             # a start or end tag, with its name
             | !--(?:-?>|.*?(?:--!?>|\Z))                                        # a comment
             | [!?/][^>]*+>?                                                     # a declaration
             | [a-zA-Z].*                                                        # a tag that is cut off
         ))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NUMERIC_ENTITY_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAMED_ENTITY_RE = re.compile(r"&([a-zA-Z0-9]+[;=]?)")
_DOCUMENT_ROOT = -1


def _decode_entities(text: str) -> str:
    """Decode entities, truncating numeric ones to eight digits (already out of range) to avoid Python's digit limit."""
    return unescape(_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute(value: str) -> str:
    """Decode an attribute value, matching only whole entity names so ``&region=`` in a URL is not read as ``&reg``."""
    if "&" not in value:
        return value
    return _decode_entities(
        _NAMED_ENTITY_RE.sub(
            lambda match: match[0] if match[1] in html5 else f"&amp;{match[1]}", value
        )
    )


class _ParsedPage:
    """A page tokenized into tags and the text before each. Elements are identified by their start tag index."""

    def __init__(self, html: str):
        # The split repeats in runs of four: a text segment, then the pattern's three capture groups.
        parts = _TAG_RE.split(html)
        self.texts, self.tags = parts[0::4], parts[1::4]
        self.names = names = [name.lower() if name else "" for name in parts[3::4]]
        # Index of the tag that closes each element. The extra last entry marks the end of the document.
        self.ends = ends = [len(names)] * (len(names) + 1)
        open_elements, open_counts = [], {}
        for position, name in enumerate(names):
            if not name or name in _VOID_ELEMENTS:
                ends[position] = position
            elif name[0] != "/":
                open_elements.append(position)
                open_counts[name] = open_counts.get(name, 0) + 1
            elif open_counts.get(name := name[1:]):
                closed_name = None
                while closed_name != name:
                    element = open_elements.pop()
                    ends[element], closed_name = position, names[element]
                    open_counts[closed_name] -= 1

    def find_all(self, within: int, name: str, hint: str = "") -> Iterator[int]:
        """Yield descendants of ``within`` with the given name, skipping those whose tag cannot contain ``hint``."""
        element = within
        for _ in range(self.names[within + 1 : self.ends[within]].count(name)):
            element = self.names.index(name, element + 1)
            if hint in self.tags[element] or "&" in self.tags[element]:
                yield element

    def find(
        self, within: int | None, name: str, attribute: str = "", value: str = ""
    ) -> int | None:
        if within is not None:
            for element in self.find_all(within, name, value):
                if not attribute or self.attributes(element).get(attribute) == value:
                    return element
        return None

    def attributes(self, element: int | None) -> dict[str, str]:
        matches = (
            []
            if element is None
            else _ATTRIBUTE_RE.findall(self.tags[element], len(self.names[element]) + 1)
        )
        return {
            key.lower(): _decode_attribute("".join(value_groups))
            for key, *value_groups in reversed(matches)
        }

    def pieces(self, element: int) -> list[tuple[str, str]]:
        """Return the element's text segments between tags, each paired with the name of the preceding tag."""
        tag_indices = range(element, self.ends[element])
        return [
            (_decode_entities(text), self.names[tag])
            for tag in tag_indices
            if (text := self.texts[tag + 1])
        ]

    def text(self, element: int | None) -> str | None:
        return (
            None
            if element is None
            else "".join(
                map(_decode_entities, self.texts[element + 1 : self.ends[element] + 1])
            )
        )

    def markup(self, element: int) -> str:
        end = self.ends[element]
        has_end_tag = (
            end < len(self.tags) and self.names[end] == "/" + self.names[element]
        )
        body = "".join(
            [self.tags[tag] + self.texts[tag + 1] for tag in range(element, end)]
        )
        return body + self.tags[end] if has_end_tag else body


def search_page_parts(html: str, site: dict, wanted: Collection[str]) -> dict:
    """Return whether a search page has a results container and, if requested, the raw fields of its cards."""
    page = _ParsedPage(html)
    container = page.find(
        _DOCUMENT_ROOT, "div", "data-testid", site["container_test_id"]
    )
    parts = {"has_container": container is not None}
    if container is not None and "cards" in wanted:
        parts["cards"] = [
            (
                page.text(page.find(card, "h2")),
                page.text(page.find(card, "address")),
                page.attributes(page.find(card, "a")).get("href"),
            )
            for card in page.find_all(container, "div", site["card_class"])
            if site["card_class"] in page.attributes(card).get("class", "").split()
        ]
    return parts


def detail_page_parts(html: str, site: dict, wanted: Collection[str]) -> dict:
    """Return which parts are present under a detail page's root, and the raw content of the requested ones."""
    page = _ParsedPage(html)
    root = page.find(_DOCUMENT_ROOT, "div", "data-testid", site["root_test_id"])
    gallery = page.find(root, "section", "aria-labelledby", site["gallery_label"])
    block = page.find(root, "div", "class", site["block_class"])
    thumbnail = page.find(root, "div", "data-testid", site["thumbnail_test_id"])
    parts = {
        "has_root": root is not None,
        "has_gallery": gallery is not None,
        "has_block": block is not None,
        "has_thumbnail": thumbnail is not None,
        "plan_srcset": page.attributes(
            page.find(page.find(thumbnail, "picture"), "source")
        ).get("srcset"),
    }
    if gallery is not None and "sources" in wanted:
        parts["sources"] = [
            page.attributes(source)
            for picture in page.find_all(gallery, "picture")
            for source in page.find_all(picture, "source")
        ]
    if block is not None and "details_html" in wanted:
        parts["details_html"] = page.markup(block)
    if block is not None and "block_texts" in wanted:
        parts["block_texts"] = page.pieces(block)
    if block is not None and "address_texts" in wanted:
        address = page.find(block, "address")
        parts["address_texts"] = [] if address is None else page.pieces(address)
    return parts
