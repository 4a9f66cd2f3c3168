"""Block features for the content extraction model: DOM ancestors, text and page position."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import accumulate

from cabstand.llm.dom import Block, Element
from cabstand.llm.page_parts import infer_sections

_SECTION_BY_TAG = {
    "article": "content",
    "main": "content",
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "dialog": "notice",
    "form": "form",
}
# Common boilerplate phrases in notices, footers and calls to action.
_BOILERPLATE_PATTERN = re.compile(
    "©|cookie|rights reserved|privacy|subscribe|newsletter|sign up|log in|advertis|sponsored"
    "|share this|read more|comment|reply"
)
_SHORT_WORDS = 40
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_CONTENT_SECTIONS = frozenset({"content"})


def _get_element_sections(element: Element) -> set[str]:
    return (infer_sections(element.names) | {_SECTION_BY_TAG.get(element.tag)}) - {None}


def _get_ancestor_context(
    blocks: list[Block], elements: list[Element]
) -> tuple[dict, dict]:
    """Map each element to its own and its ancestors' tags and page sections.

    An element containing most of the text and an ``h1`` is treated as a wrapper regardless of its
    name. A header inside the content is labelled as the article lead, not the page header.
    """
    offsets = [0, *accumulate(len(block.text) for block in blocks)]
    cum_h1 = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    tags = {None: frozenset()}
    sections = {None: frozenset()}
    for element in elements:
        first, end = element.first, element.end
        own_sections = _get_element_sections(element)
        if (
            cum_h1[end] > cum_h1[first]
            and 2 * (offsets[end] - offsets[first]) > offsets[-1]
        ):
            own_sections &= _CONTENT_SECTIONS | {"header"}
        if (
            "header" in own_sections
            and "content" in own_sections | sections[element.parent]
        ):
            own_sections = own_sections - {"header"} | {"lead"}
        tags[element] = tags[element.parent] | {f"in:{element.tag}"}
        sections[element] = sections[element.parent] | own_sections
    return tags, sections


def _get_container(block: Block) -> Element:
    element = block.element
    return (
        element.parent
        if element.end - element.first == 1 and element.parent
        else element
    )


def _get_prose_lengths(blocks: list[Block], sections: dict) -> list[float]:
    """Return each block's non-link character count, or 0 for headings and non-content sections."""
    return [
        (
            len(block.text) * (1 - block.link_share)
            if sections[block.element] <= _CONTENT_SECTIONS
            and block.element.tag not in _HEADING_TAGS
            else 0
        )
        for block in blocks
    ]


def _find_headline(blocks: list[Block], sections: dict) -> int | None:
    """Return the index of the ``h1`` block least likely to be the site name, if any."""
    candidates = [
        ("content" in sections[block.element], -block.link_share, i)
        for i, block in enumerate(blocks)
        if block.element.tag == "h1"
        and sections[block.element] <= _CONTENT_SECTIONS | {"lead"}
    ]
    return max(candidates)[-1] if candidates else None


def _find_article_element(
    blocks: list[Block], prose_lens: list[float], headline: int
) -> Element:
    """Return the smallest element containing the headline and some prose after it."""
    article = blocks[headline].element
    prose_offsets = [0, *accumulate(prose_lens)]
    while article.parent and prose_offsets[article.end] == prose_offsets[headline]:
        article = article.parent
    return article


def _find_densest_container(
    blocks: list[Block], prose_lens: list[float], sections: dict
) -> Element:
    """Return the container with the most prose, preferring those marked as content."""
    totals = Counter()
    for block, length in zip(blocks, prose_lens, strict=True):
        totals[
            _get_container(block), length > 0 and "content" in sections[block.element]
        ] += length
    return max(totals, key=lambda key: (key[1], totals[key]))[0]


def extract_block_features(
    blocks: list[Block], elements: list[Element]
) -> list[list[str]]:
    """Return the active feature names for each block."""
    if not blocks:
        return []
    tags, sections = _get_ancestor_context(blocks, elements)
    prose_lens = _get_prose_lengths(blocks, sections)
    headline = _find_headline(blocks, sections)
    article = (
        None
        if headline is None
        else _find_article_element(blocks, prose_lens, headline)
    )
    densest = _find_densest_container(blocks, prose_lens, sections)
    total_prose = max(sum(prose_lens), 1)
    has_content_section = any(
        "content" in block_sections for block_sections in sections.values()
    )
    cum_links = [0, *accumulate(block.link_share > 0.8 for block in blocks)]
    features = []
    for i, block in enumerate(blocks):
        element = block.element
        n_words = block.text.count(" ") + 1
        block_sections = sections[element]
        maybe_content = block_sections <= _CONTENT_SECTIONS
        in_densest = densest.first <= i < densest.end
        in_article = article and (
            article.first <= i < article.end if article.parent else "page"
        )
        headline_side = None if headline is None else max(min(i - headline, 1), -1)
        container = _get_container(block)
        link_density = (cum_links[container.end] - cum_links[container.first]) / max(
            container.end - container.first, 1
        )
        is_boilerplate = n_words <= _SHORT_WORDS and bool(
            _BOILERPLATE_PATTERN.search(block.text.lower())
        )
        features.append(
            [
                *tags[element],
                *(f"part:{section}" for section in block_sections),
                f"tag:{element.tag}",
                f"tag:{element.tag}:{in_article}:{maybe_content}",
                f"words:{min(n_words.bit_length(), 7)}",
                f"links:{round(block.link_share * 4)}",
                f"prose_share:{int(3 * prose_lens[i] / total_prose)}",
                f"sentence:{block.text.endswith(('.', '!', '?'))}",
                f"stock:{is_boilerplate}",
                f"headline:{headline_side}:{in_article}",
                f"named:{has_content_section}:{'content' in block_sections}:{maybe_content}",
                f"region:{in_densest}:{in_article}:{maybe_content}",
                f"beside_prose:{container is densest}:{maybe_content}",
                f"beside_links:{math.ceil(2 * link_density)}:{container is densest}",
            ]
        )
    return features


def shares_previous_container(blocks: list[Block]) -> list[bool]:
    """Return whether each block has the same container as the previous block."""
    containers = [None, *map(_get_container, blocks)]
    return [containers[i] is containers[i + 1] for i in range(len(blocks))]
