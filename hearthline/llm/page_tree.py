"""Build the element tree of a web page from the events of the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_TABLE_PART_TAGS = frozenset("caption tbody td tfoot th thead tr".split())
_OTHER_BLOCK_TAGS = "address blockquote dd details dl dt fieldset figcaption figure hgroup hr li ol p pre summary table ul"
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | _TABLE_PART_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"tr", "td", "th"}} | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
LANDMARK_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|comments?|commentlist|consent|cookies?|footer|gdpr"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|recommended|related|replies"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|topbar)(?![a-z])"
    r"|(?<![\w-])((global|main|page|site|top)[-_]?)?header(?![\w-])"
)
# Modifiers like "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(category|has|no|tag|with|without)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CODE_POINT_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CAMEL_CASE_BOUNDARY_PATTERN = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MAX_HEADLINE_PIECES = 50


class Node:
    """An HTML element spanning ``pieces[first:end]`` of its page. ``own_chars`` is its text length excluding children.

    ``is_leading`` is true if none of the parent's direct text precedes the element.
    """

    own_chars = end = 0
    is_furniture = in_furniture = is_main = in_article = in_link = is_unseen = (
        has_breaks
    ) = False
    classes = ""

    def __init__(self, tag: str, parent: "Node | None", first: int) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.is_headline = tag == "h1"
        self.is_leading = not (parent and parent.own_chars)


class PageTree(HTMLParser):
    """Parse a page into ``nodes`` (in document order, body first) and visible text ``pieces``.

    Blocks are separated by spaces. As in a browser, omitted end tags are implied and unmatched ones are ignored.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.pieces: list[str] = []
        self.nodes = [Node("body", None, 0)]
        self._current = self.nodes[0]
        self._open = Counter()
        self._title = ""
        # HTMLParser fails on marked sections, which browsers treat as comments, and on overlong character references.
        self.feed(_LONG_CODE_POINT_PATTERN.sub(r"&#\1", html).replace("<![", "<!-["))
        # close() would emit a truncated trailing tag or comment as text.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        while self._current.parent:
            self._close(self._current)
        self._current.end = len(self.pieces)
        self._mark_titled_heading()

    def _mark_titled_heading(self) -> None:
        """Mark the first heading of any level that matches at least half of the page title as a headline."""
        title = " ".join(self._title.split())
        for node in self.nodes:
            if (
                node.tag in HEADING_TAGS
                and not node.in_furniture
                and node.end - node.first <= _MAX_HEADLINE_PIECES
            ):
                text = " ".join("".join(self.pieces[node.first : node.end]).split())
                if text and 2 * len(text) >= len(title) and text in title:
                    node.is_headline = True
                    return

    def _close(self, node: Node) -> None:
        while self._current is not node.parent:
            closed, self._current = self._current, self._current.parent
            closed.end = len(self.pieces)
            self._open[closed.tag] -= 1
            if closed.tag in BLOCK_TAGS and not closed.is_unseen:
                self.pieces.append(" ")

    def _describe(self, node: Node, attributes: dict[str, str | None]) -> None:
        tag, role = node.tag, attributes.get("role")
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        node.is_unseen = node.parent.is_unseen or tag in _NON_TEXT_TAGS or is_hidden
        node.in_link = node.parent.in_link or (tag == "a" and "href" in attributes)
        is_article_body = attributes.get("itemprop") == "articleBody"
        node.is_main = tag == "main" or role == "main" or is_article_body
        node.in_article = node.parent.in_article or tag == "article" or is_article_body
        node.classes = attributes.get("class") or ""
        node.is_furniture = self._is_furniture(
            tag, role, f"{node.classes} {attributes.get('id') or ''}"
        )
        node.in_furniture = node.parent.in_furniture or node.is_furniture

    def _is_furniture(self, tag: str, role: str | None, names: str) -> bool:
        if tag == "header" and (self._open["article"] or self._open["main"]):
            return False
        # Treat a nested <article> as a user comment on the outer article.
        if (
            tag in LANDMARK_TAGS
            or tag == "form"
            or role in _BOILERPLATE_ROLES
            or (tag == "article" and self._open[tag])
        ):
            return True
        if (
            names.isspace()
            or tag in HEADING_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        return bool(
            _BOILERPLATE_NAME_PATTERN.search(
                _MODIFIER_NAME_PATTERN.sub(
                    "", _CAMEL_CASE_BOUNDARY_PATTERN.sub("-", names).lower()
                )
            )
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if (
            tag in BLOCK_TAGS
            and self._current.is_unseen == self._current.block.is_unseen
        ):
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._current.block)
        elif tag == "a" == self._current.tag:
            self._close(self._current)
        if (tag in BLOCK_TAGS or tag == "br") and not self._current.is_unseen:
            self.pieces.append(" ")
        self._current.has_breaks |= tag == "br"
        if tag not in _VOID_TAGS:
            node = Node(tag, self._current, len(self.pieces))
            self._describe(node, dict(attrs))
            self.nodes.append(node)
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            node = self._current
            while node.tag != tag:
                node = node.parent
            self._close(node)
        elif tag in ("p", "br") and not self._current.is_unseen:
            self.pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._current.is_unseen:
            self.pieces.append(data)
            self._current.own_chars += len(data.strip())
        elif self._current.tag == "title" and not self._open["svg"]:
            self._title = self._title or data
