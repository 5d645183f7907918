"""Parsing of HTML pages into lines of text, classified by their markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by how they affect the text they contain.
_HIDDEN_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video button select "
    "textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "html body main article section div ul ol dl table tr figure hr address center details "
        "summary fieldset hgroup".split()
    )
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd td th tr".split())

# Keywords in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords of modifier classes, such as "has-sidebar" or "tag-social", which are not boilerplate.
_MODIFIER_KEYWORDS = frozenset("has with no tag category".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Page section types, ordered from least to most likely to contain the main text.
_HIDDEN, _AROUND, _UNMARKED, _MAIN, _ARTICLE = range(5)


class Line(NamedTuple):
    """The text of one block, and whether it is marked up as an article heading or paragraph."""

    text: str
    is_article_prose: bool


def extract_content_lines(html: str) -> list[Line]:
    """Return candidate main-text blocks in document order, decoded and whitespace-normalized.

    Excludes hidden content, boilerplate (menus, ads, comments, etc.), link-only blocks outside an
    article, and everything outside the article or main element if the page has one. Unclosed and
    unmatched tags are tolerated.
    """
    parser = _ContentParser()
    parser.feed(html)
    parser.close()
    best_section = max((section for section, _ in parser.lines), default=_UNMARKED)
    return [line for section, line in parser.lines if section == best_section]


class _Element(NamedTuple):
    tag: str
    part: int
    is_prose: bool


class _ContentParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[tuple[int, Line]] = []
        self._open = [_Element("", _UNMARKED, False)]
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._owner = self._open[0]
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
                self._close(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            section = _classify_section(tag, dict(attrs), parent)
            self._open.append(
                _Element(tag, section, parent.is_prose or tag in _PROSE_TAGS)
            )
            self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].part >= _UNMARKED:
            self._pieces.append(data)
            self._owner = self._open[-1]
            if self._only_links and not self._depths["a"]:
                self._only_links = not any(map(str.isalnum, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _close(self, tag: str) -> None:
        target_depth = self._depths[tag] - 1
        while self._depths[tag] > target_depth >= 0:
            self._depths[self._open.pop().tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            _, section, is_prose = self._owner
            if section == _ARTICLE or not (
                self._only_links and any(map(str.isalnum, text))
            ):
                self.lines.append(
                    (section, Line(text, is_prose and section == _ARTICLE))
                )
        self._pieces, self._only_links = [], True


def _classify_section(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> int:
    """Return the page section type of an element's content."""
    style = (attributes.get("style") or "").replace(" ", "")
    is_hidden = tag in _HIDDEN_TAGS or "hidden" in attributes or "display:none" in style
    if is_hidden or parent.part == _HIDDEN:
        return _HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return max(parent.part, _MAIN)

    boilerplate_markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        for name in " ".join(
            attributes.get(key) or "" for key in ("class", "id", "role")
        ).split():
            tokens = {token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)}
            if not tokens & _MODIFIER_KEYWORDS:
                boilerplate_markers |= tokens & _BOILERPLATE_KEYWORDS
    if parent.part == _ARTICLE:
        boilerplate_markers.discard(
            "header"
        )  # A header inside an article contains its headline
    if boilerplate_markers or parent.part == _AROUND:
        return _AROUND
    is_article = "article" in (tag, attributes.get("role"))
    return _ARTICLE if is_article else parent.part
