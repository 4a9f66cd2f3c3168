"""Parse HTML into leaf blocks: runs of text delimited by block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

from cabstand.llm.page_parts import infer_sections

# Tags that start a new block, and tags whose content is not rendered as prose.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Inline tags commonly used to wrap ads and notices.
_INLINE_WRAPPER_TAGS = frozenset({"a", "ins", "small", "span"})
# Open elements that each start tag implicitly closes, in addition to ``p``.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# These references can exceed Python's int conversion limit and are not valid code points anyway.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element with its class, id and role tokens and its range of block indices."""

    tag: str
    names: str
    parent: Element | None
    first: int
    end: int = 0


@dataclass
class Block:
    """Whitespace-normalized text with its innermost element and link density."""

    text: str
    element: Element
    link_share: float


def _get_element_names(tag: str, attributes: dict[str, str | None]) -> str:
    """Join the site-defined names: the tag of a custom element, and the class, id and role."""
    names = (tag if "-" in tag else None, *map(attributes.get, ("class", "id", "role")))
    return " ".join(filter(None, names))


def _is_boilerplate_block(tag: str, attributes: dict[str, str | None]) -> bool:
    """Check whether an inline or custom element is named as boilerplate and needs its own block."""
    if "-" in tag:
        return bool(
            infer_sections(_get_element_names(tag, attributes)) - {"content", "meta"}
        )
    return tag in _INLINE_WRAPPER_TAGS and bool(
        infer_sections(_get_element_names(tag, attributes)) & {"advert", "notice"}
    )


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element("body", "", None, 0)]
        self._current = self.elements[0]
        self._open = Counter()
        # Count inline tags nested in an element with the same tag so their end tags don't close it.
        self._nested = Counter()
        self._unseen = 0
        # The element containing the open link; closing it also ends an unclosed link.
        self._around_link: Element | None = None
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
            self._enter(tag, attributes)
        elif tag in _IGNORED_TAGS:
            self._enter(tag, attributes)
        elif tag in ("br", "hr"):
            self.handle_data(" ")
        elif not self._unseen and _is_boilerplate_block(tag, attributes):
            self._end_block()
            self._enter(tag, attributes)
        elif self._open[tag]:
            self._nested[tag] += 1
        if tag == "a" and "href" in attributes:
            self._around_link = self._current

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._around_link = None
        if self._nested[tag]:
            self._nested[tag] -= 1
            return
        open_count = self._open[tag]
        if tag in _BLOCK_TAGS or (open_count and tag not in _IGNORED_TAGS):
            self._end_block()
        while open_count and self._open[tag] == open_count:
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            if self._around_link:
                self._linked += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        while self._current.parent:
            self._close()
        self._current.end = len(self.blocks)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._current, min(self._linked / len(text), 1))
            )
        self._pieces, self._linked = [], 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        names = _get_element_names(tag, attributes)
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            names += " hidden"
        self._current = Element(tag, names, self._current, len(self.blocks))
        self.elements.append(self._current)
        self._open[tag] += 1
        self._unseen += tag in _IGNORED_TAGS

    def _close(self) -> None:
        element, self._current = self._current, self._current.parent
        element.end = len(self.blocks)
        self._open[element.tag] -= 1
        self._nested[element.tag] = 0
        self._unseen -= element.tag in _IGNORED_TAGS
        if element is self._around_link:
            self._around_link = None


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return blocks in document order and elements with parents first; tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.blocks, parser.elements
