"""Array expressions that scale to documents with a large number of spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute cumulative sums or maxima of non-negative ints in log2(n) offset-doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        zeros = F.array_repeat(F.lit(0), F.pow(F.lit(2), step).cast("int"))
        shifted = F.slice(F.concat(zeros, acc), 1, F.size(acc))
        return F.zip_with(acc, shifted, lambda left, right: combine(left, right))

    def scan(items: Column) -> Column:
        last_step = F.ceil(F.log2(F.greatest(F.size(items), F.lit(1)))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), items, scan_step)

    return let(values.cast("array<int>"), scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping spans, given as structs sorted by ``start`` with an exclusive ``end``.

    Each merged span takes the maximum ``end`` of its group and all other fields of the first span.
    """

    def merge(items: Column, max_ends: Column) -> Column:
        def is_group_start(index: Column) -> Column:
            return F.coalesce(
                items[index]["start"] >= F.get(max_ends, index - 1), F.lit(True)
            )

        def extend_spans(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda first, group: items[first].withField(
                    "end",
                    max_ends[F.coalesce(F.get(starts, group + 1), F.size(items)) - 1],
                ),
            )

        return let(
            F.filter(F.transform(items, lambda _, i: i), is_group_start), extend_spans
        )

    return let(
        spans,
        lambda items: let(
            prefix_scan(items["end"], F.greatest), lambda ends: merge(items, ends)
        ),
    )
