"""Column-level operators: projection by prefix, value replacement, row
filters with the null handling of the original frames, and null-row drops.
All are single projections or filters, pushed down to the scan by Catalyst
where the source allows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(c: str) -> str:
    return f"`{c}`"


def select_by_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Columns whose name starts with ``prefix``, renamed without it (only
    the exact prefix is removed), after the ``keep`` columns."""
    picked = [c for c in df.columns if c.startswith(prefix)]
    return df.select(*[F.col(_q(c)) for c in keep], *[F.col(_q(c)).alias(c[len(prefix):]) for c in picked])


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (), rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop and rename columns in one projection."""
    cols = list(keep) if keep is not None else [c for c in df.columns if c not in drop]
    rename = rename or {}
    return df.select(*[F.col(_q(c)).alias(rename.get(c, c)) for c in cols])


def replace_value(df: DataFrame, text: str, replacement: str) -> DataFrame:
    """Replace one exact text value in every string column."""
    return df.select(
        *[
            F.when(F.col(_q(f.name)) == F.lit(text), F.lit(replacement)).otherwise(F.col(_q(f.name))).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(_q(f.name))
            for f in df.schema.fields
        ]
    )


def not_equal(col: str, value) -> Column:
    """``col != value`` that keeps rows where ``col`` is null, as an
    inequality mask over a frame with missing values does."""
    return ~F.col(_q(col)).eqNullSafe(F.lit(value))


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (all columns by default)."""
    return df.na.drop("any", subset=list(columns) if columns else None)
