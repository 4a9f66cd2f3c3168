"""Optimizer barrier to avoid re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``expr``.

    The optimizer pushes a filter below a projection by inlining the projected expression.
    It cannot do that with the output of a generator, which here yields exactly one row.
    """
    return F.explode(F.array(expr))
