"""Infer web page sections, such as menus and adverts, from names in the markup."""

from __future__ import annotations

import re

# Keywords that identify page sections in class, id and role attributes.
_SECTION_KEYWORDS = {
    "content": "article body content entry main post story text prose blog",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pager pagination "
    "tabs toc links",
    "header": "header head hdr masthead topbar top logo brand",
    "footer": "footer foot ftr bottom contentinfo copyright legal imprint colophon",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending "
    "teaser more",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog overlay disclaimer",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle banner sponsor "
    "sponsored promo promotion",
    "form": "form search login signup subscribe newsletter",
    "comment": "comment comments cmt reply replies respond responses discussion disqus feedback",
    "meta": "share sharing social tags byline author meta date",
    "hidden": "hidden",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def infer_sections(names: str) -> set[str]:
    """Return the sections matching tokens in ``names``, e.g. ``notice`` for ``cookieBar``."""
    return {
        _SECTION_BY_KEYWORD.get(token.lower())
        for token in _NAME_TOKEN_PATTERN.findall(names)
    } - {None}
