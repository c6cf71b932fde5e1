"""Parse HTML into one line of text per block element, using the standard library's event-based parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
}
TABLE_TAGS = {"table", "caption", "thead", "tbody", "tfoot", "tr", "th", "td"}
BOILERPLATE_TAGS = {
    "nav",
    "menu",
    "header",
    "footer",
    "aside",
    "form",
    "fieldset",
    "dialog",
    "search",
}
CONTAINER_TAGS = {
    "html",
    "body",
    "main",
    "article",
    "section",
    "div",
    "center",
    "address",
    "details",
    "summary",
    "hgroup",
}
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS | {"br", "hr"}
NON_TEXT_TAGS = {
    "title",
    "script",
    "style",
    "noscript",
    "template",
    "svg",
    "iframe",
    "object",
    "canvas",
    "audio",
    "video",
}
FORM_CONTROL_TAGS = {"button", "select", "datalist", "textarea", "label"}
INLINE_TAGS = {"a", "span", "small", "ins"}
VOID_TAGS = {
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
    "param",
    "source",
    "track",
    "wbr",
}
# Maps each element whose end tag may be omitted to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
    "a": {"a"},
}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS | {"p"}
)

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = {
    *(
        "ad",
        "ads",
        "advert",
        "adverts",
        "advertisement",
        "advertising",
        "promo",
        "sponsor",
        "sponsored",
    ),
    *(
        "nav",
        "navbar",
        "navigation",
        "menu",
        "menubar",
        "breadcrumb",
        "breadcrumbs",
        "pagination",
        "pager",
    ),
    *(
        "header",
        "masthead",
        "banner",
        "topbar",
        "footer",
        "contentinfo",
        "copyright",
        "disclaimer",
    ),
    *(
        "sidebar",
        "aside",
        "complementary",
        "widget",
        "related",
        "recommended",
        "share",
        "sharing",
        "social",
    ),
    *(
        "notice",
        "cookie",
        "cookies",
        "consent",
        "gdpr",
        "alert",
        "dialog",
        "modal",
        "popup",
        "paywall",
    ),
    *("newsletter", "subscribe", "signup", "login", "search"),
    *("comment", "comments", "reply", "replies", "respond", "discussion"),
}
ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``start`` to ``stop`` (exclusive).

    ``block`` is the nearest enclosing block element. ``box`` is the nearest enclosing container, that is,
    a block other than a paragraph, list or similar.
    """

    tag: str
    classes: str = ""
    parent: Element | None = None
    start: int = 0
    stop: int = 0
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    article: Element | None = None
    block: Element | None = None
    box: Element | None = None


@dataclass(slots=True)
class Line:
    """The text of one block, with its link character count and the number of tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, start: int
) -> Element:
    classes, element_id, role = (
        attributes.get(key) or "" for key in ("class", "id", "role")
    )
    tokens = set(
        map(str.lower, NAME_TOKEN_PATTERN.findall(f"{classes} {element_id} {role}"))
    )
    boilerplate_matches = tokens & BOILERPLATE_KEYWORDS | BOILERPLATE_TAGS & {tag}
    # An article header contains the title, so only the page header counts as boilerplate.
    if parent.article or tokens & ARTICLE_KEYWORDS:
        boilerplate_matches.discard("header")
    is_main = (
        tag == "main" or role == "main" or attributes.get("itemprop") == "articleBody"
    )
    is_boilerplate = (
        bool(boilerplate_matches) and not is_main and tag not in ("html", "body")
    )
    is_hidden = "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    is_inline_boilerplate = (
        is_boilerplate and tag in INLINE_TAGS and parent.block.tag != "pre"
    )
    skip_text = (
        parent.unseen
        or tag in NON_TEXT_TAGS
        or tag in FORM_CONTROL_TAGS
        or bool(is_hidden)
        or is_inline_boilerplate
    )
    element = Element(
        tag,
        classes,
        parent,
        start,
        start,
        is_boilerplate,
        skip_text,
        parent.in_link or "href" in attributes,
    )
    element.article = (
        element if is_main or tag == "article" or role == "article" else parent.article
    )
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.box = (
        element
        if tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS or tag == "td"
        else parent.box
    )
    return element


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.open = root = Element("")
        root.block = root.box = root
        self.elements, self.lines = [root], []
        self._open_tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._link_chars = self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while tag in IMPLICITLY_CLOSED_BY.get(
            (current := self.open if tag == "a" else self.open.block).tag, ()
        ):
            if self.open.unseen and not current.unseen:
                break
            self.handle_endtag(current.tag)
        if tag in BLOCK_TAGS and not self.open.unseen:
            self._end_line()
        self._tags += not self.open.unseen
        if tag not in VOID_TAGS:
            self.open = _build_element(
                tag, dict(attrs), self.open, len(self.lines) + bool(self._text)
            )
            self.elements.append(self.open)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag] and self._leave().tag != tag:
            continue

    def handle_data(self, data: str) -> None:
        if not self.open.unseen and (self._text or not data.isspace()):
            self._text.append(data)
            self._link_chars += len(" ".join(data.split())) if self.open.in_link else 0

    def close(self) -> None:
        super().close()
        while self.open:
            self._leave()

    def _leave(self) -> Element:
        element = self.open
        if element is element.block and not element.unseen:
            self._end_line()
        element.stop, self.open = len(self.lines), element.parent
        self._open_tags[element.tag] -= 1
        return element

    def _end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self.open.block))
            self._tags = 0
        self._text, self._link_chars = [], 0


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and its elements in document order. Parsing of malformed HTML is best-effort."""
    parser = _LineParser()
    # Browsers treat marked sections as comments, but some HTMLParser versions raise on unrecognized ones.
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    return parser.lines, parser.elements
