"""Templates for detecting license notices in text."""

from __future__ import annotations

import re
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


@dataclass(frozen=True)
class Template:
    """A labelled license notice. Phrases in braces distinguish licenses and must match exactly."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        """The template text, tokenized the same way as scanned documents."""
        return _split_words(self.text)

    @property
    def required(self) -> list[str]:
        """The phrases in braces, normalized and padded with a space on each side."""
        return [
            f" {' '.join(_split_words(phrase))} "
            for phrase in re.findall(r"\{(.*?)\}", self.text)
        ]


# Phrases that indicate a license family regardless of context.
KEY_PHRASES = (
    Template("cc-by", "{CC BY}"),
    Template("gpl", "{General Public License}"),
    Template("reserved", "{All rights reserved}"),
)

# Creative Commons licenses: abbreviation to full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (label, name, version).
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Standard notices of common licenses and their usual one-line forms, labelled by SPDX identifier.
NOTICES = (
    Template("mit", "under the {MIT License}"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "{without restriction}, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template("apache-2.0", "under the {Apache License}, Version {2.0}"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, {are "
        "permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with "
        "or without fee} is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template(
        "unlicense",
        "This is free and {unencumbered} software released into the {public domain}",
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    *(
        Template(label, f"{{{name}}}, {{version {version}}}")
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"you can redistribute it and/or modify it under the terms of the {{{name}}} as "
            f"published by the Free Software Foundation, either {{version {version}}} of the "
            "License",
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(f"cc-{short_name.lower()}-4.0", text)
        for short_name, full_name in _CREATIVE_COMMONS.items()
        for text in (
            f"{{CC {short_name} 4.0}}",
            f"Creative {{Commons {full_name} 4.0}} International",
        )
    ),
)
