"""Helpers for avoiding repeated evaluation of expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*columns: Column) -> Column:
    """Project the named `columns` so that downstream filters and joins do not recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, which would parse every
    line several times. Spark cannot push such a filter below this single-row generator.
    """
    return F.inline(F.array(F.struct(*columns)))
