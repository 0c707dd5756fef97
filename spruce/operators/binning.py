"""Binning and scaling: equal-frequency and equal-width bins, min-max scaling.

Fitting reads bounded statistics (edges, a minimum and a maximum); applying
is a projection with those values as literals, so the table itself is never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.operators.quantiles import exact_quantiles


def bin_by_edges(x: Column, inner_edges: Sequence[float]) -> Column:
    """Number of inner edges strictly below ``x``: right-closed bins where the
    minimum falls in bin 0. Null gives null."""
    edges = sorted(set(inner_edges))
    if not edges:
        return F.when(x.isNotNull(), F.lit(0))
    total = F.lit(0)
    for e in edges:
        total = total + (x > F.lit(e)).cast("int")
    return total.cast("int")


def quantile_edges(df: DataFrame, columns: Sequence[str], q: int = 10) -> dict[str, list[float]]:
    """Distinct inner edges of ``q`` equal-frequency bins per column: the
    1/q .. (q-1)/q quantiles, linearly interpolated, repeated edges merged."""
    probs = [i / q for i in range(1, q)]
    qs = exact_quantiles(df, columns, probs)
    return {c: sorted({v for v in vals if v is not None}) for c, vals in qs.items()}


def quantile_bins(df: DataFrame, columns: dict[str, str], q: int = 10) -> DataFrame:
    """Add equal-frequency bin numbers: ``columns`` maps source to output."""
    edges = quantile_edges(df, list(columns), q)
    return df.withColumns({out: bin_by_edges(F.col(src), edges[src]) for src, out in columns.items()})


def range_of(df: DataFrame, col: str) -> tuple[float | None, float | None]:
    row = df.agg(F.min(col).alias("m"), F.max(col).alias("M")).first()
    return row["m"], row["M"]


def equal_width_bin(x: Column, lo: float | None, hi: float | None, k: int = 4) -> Column:
    """Bin 0..k-1 of ``k`` equal-width right-closed bins over ``[lo, hi]``;
    when ``hi == lo`` every value is in bin 0."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    w = (hi - lo) / k
    return bin_by_edges(x, [lo + w * j for j in range(1, k)]) if w > 0 else F.when(x.isNotNull(), F.lit(0))


def labelled(bin_col: Column, labels: Sequence[str]) -> Column:
    """The label of each bin number; null stays null."""
    return F.when(bin_col.isNotNull(), F.element_at(F.array(*[F.lit(v) for v in labels]), F.coalesce(bin_col, F.lit(0)) + 1))


def min_max_scaled(x: Column, lo: float | None, hi: float | None) -> Column:
    """``(x - lo) / (hi - lo)``, 0 for every value when ``hi == lo``; null
    stays null."""
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
