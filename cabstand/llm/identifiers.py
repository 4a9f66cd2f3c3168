"""Column expressions that detect direct identifiers (PII) using regexes and checksums."""

from __future__ import annotations

from collections.abc import Callable
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.llm.arrays import let, prefix_scan


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), passes_luhn
    ).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


class IdentifierKind(NamedTuple):
    """An identifier type, defined by a required substring (``sign``), a regex and a validator."""

    sign: str
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIER_KINDS = {
    "email": IdentifierKind(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: value.isNotNull(),
    ),
    "ip": IdentifierKind(
        ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": IdentifierKind("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": IdentifierKind("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}


def find_matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match is a struct with ``start`` and exclusive ``end`` offsets in code points, the matched
    ``value``, and the text ``before`` and ``after`` it, up to the adjacent matches.
    """

    def build_match_structs(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        offset_deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            prefix_scan(offset_deltas, add),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            ),
        )

    def with_match_context(values: Column) -> Column:
        segments = F.struct(
            values.alias("values"), F.split(text, pattern).alias("gaps")
        )
        return F.when(F.size(values) > 0, let(segments, build_match_structs)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, pattern, 0), with_match_context)


def find_identifiers(text: Column, kind: IdentifierKind) -> Column:
    """Return the valid matches of ``kind``. Substrings of invalid matches are not retried."""
    valid_matches = F.filter(
        find_matches(text, F.lit(kind.pattern)),
        lambda match: kind.is_valid(match["value"]),
    )
    return F.when(text.contains(kind.sign), valid_matches).otherwise(F.array())
