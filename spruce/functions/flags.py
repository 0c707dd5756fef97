"""0/1 flags built from exact label matches; a null never sets a flag."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column

from spruce.functions.text import exact_in


def flag_in(c: str | Column, values: Iterable[str]) -> Column:
    """1 when the value is one of ``values`` exactly, else 0 (null gives 0)."""
    return exact_in(c, values).cast("int")


def flag_both(a: str | Column, a_values: Iterable[str], b: str | Column, b_values: Iterable[str]) -> Column:
    """1 when ``a`` is in ``a_values`` and ``b`` is in ``b_values``, else 0."""
    return (exact_in(a, a_values) & exact_in(b, b_values)).cast("int")
