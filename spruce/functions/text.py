"""Text expressions: sentinels, exact matching and numbers written as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentinel_to_null(c: str | Column, sentinels: Iterable[str]) -> Column:
    """The value, or null where it equals one of the sentinel texts exactly
    (no trimming, case kept)."""
    c = _col(c)
    values = list(sentinels)
    return F.when(~c.isin(values) | c.isNull(), c)


def exact_in(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value is one of ``values`` exactly, false otherwise,
    nulls included (never null)."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))


_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def number_text_to_int(c: str | Column, zero_texts: Iterable[str] = ()) -> Column:
    """Integer part of a number written as text, truncated toward zero.

    ``4.0`` and ``4`` give 4 and ``-1`` gives -1; a text listed in
    ``zero_texts`` (matched exactly) gives 0; null or any other text gives
    null. The double step keeps ``4.0`` readable, where a direct integer cast
    fails.
    """
    c = _col(c)
    zeros = list(zero_texts)
    as_int = F.when(c.rlike(_DECIMAL), F.trim(c).try_cast("double").try_cast("long").try_cast("int"))
    if zeros:
        return F.when(c.isin(zeros), F.lit(0)).otherwise(as_int)
    return as_int
