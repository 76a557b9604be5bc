"""Parse HTML into text lines, one per block, each labelled with the page zone inferred from its markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Page zones, ordered from least to most likely to be main content. FURNITURE is boilerplate.
HIDDEN, FURNITURE, UNMARKED, MAIN, ARTICLE = range(5)

# Elements that do not break a line.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Elements that have no content and no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not rendered as text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, implicitly closed by the next element of the same type.
_OPTIONAL_END_TAGS = frozenset("dd dt li p td th tr".split())
# Tags, ARIA roles and class name keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "footer masthead menu nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Prefixes of class names that describe a layout or topic, such as "has-sidebar".
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return a ``(text, zone)`` pair for each visible block, in document order.

    Character references are decoded and whitespace is collapsed. Malformed markup is parsed on a best-effort basis:
    an end tag closes every element opened since its start tag, and an unmatched end tag is ignored.
    """
    parser = _TextLineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


class _TextLineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._open = [("", UNMARKED)]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line_zone = UNMARKED
        self._has_unlinked_words = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._break_line()
            current_tag = self._open[-1][0]
            if (
                tag not in _VOID_TAGS
                and current_tag in _OPTIONAL_END_TAGS
                and current_tag in (tag, "p")
            ):
                self.handle_endtag(current_tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                (tag, _classify_zone(self._open[-1][1], tag, dict(attrs)))
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS:
            self._break_line()
        is_open = self._n_open[tag] > 0
        while is_open:
            closed_tag, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            is_open = closed_tag != tag

    def handle_data(self, data: str) -> None:
        zone = self._open[-1][1]
        if zone == HIDDEN:
            return
        if zone != self._line_zone:
            self.end_line()
            self._line_zone = zone
        self._pieces.append(data)
        if not self._has_unlinked_words and not self._n_open["a"]:
            self._has_unlinked_words = any(map(str.isalnum, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a bogus comment, as browsers do. The standard parser may raise an error on it."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        """Flush the current line. Link-only lines outside an article are treated as navigation boilerplate."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            is_menu = (
                self._line_zone != ARTICLE
                and not self._has_unlinked_words
                and any(map(str.isalnum, text))
            )
            self.lines.append((text, FURNITURE if is_menu else self._line_zone))
        self._pieces.clear()
        self._has_unlinked_words = False

    def _break_line(self) -> None:
        if self._open[-1][1] != HIDDEN:
            self.end_line()


def _classify_zone(
    parent_zone: int, tag: str, attributes: dict[str, str | None]
) -> int:
    """Return the zone of an element's content, given its parent's zone."""
    if parent_zone == HIDDEN or tag in _NON_TEXT_TAGS:
        return HIDDEN
    if tag in ("html", "body"):
        return parent_zone
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return HIDDEN
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return max(parent_zone, MAIN)

    words = _extract_name_words(
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    )
    is_page_header = parent_zone < MAIN and (tag == "header" or "header" in words)
    if (
        parent_zone == FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or is_page_header
    ):
        return FURNITURE
    if not words.isdisjoint(_BOILERPLATE_WORDS):
        return FURNITURE
    return (
        ARTICLE
        if tag == "article" or attributes.get("itemprop") == "articleBody"
        else parent_zone
    )


def _extract_name_words(names: str) -> set[str]:
    keywords = set()
    for name in names.split():
        words = [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
        if words and words[0] not in _MODIFIER_WORDS:
            keywords.update(words)
    return keywords
