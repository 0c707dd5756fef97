"""Outliers: z-scores, the adaptive z cutoff, fixed-cutoff extremes and the
local outlier factor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def z_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column's non-null values."""
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}


def z_expr(x: Column, mean: float | None, std: float | None) -> Column:
    """``|x - mean| / std``; null for a null ``x`` or a zero deviation."""
    if mean is None or std is None or std == 0:
        return F.lit(None).cast("double")
    return F.abs(x.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def zscores(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add absolute z-score columns: ``columns`` maps source to output."""
    stats = z_stats(df, list(columns))
    return df.withColumns({out: z_expr(F.col(src), *stats[src]) for src, out in columns.items()})


def adaptive_cutoff(df: DataFrame, col: str, threshold_percent: float = 1.0, cutoffs: Sequence[int] = range(1, 10)) -> tuple[int | None, Column]:
    """The smallest cutoff ``k`` for which rows with ``z >= k`` are at most
    ``threshold_percent`` of the rows with a z-score (inclusive).

    Returns the cutoff (None when none qualifies or no z exists) and the z
    expression. One aggregate counts the rows at or above every candidate.
    """
    (mean, std), = z_stats(df, [col]).values()
    z = z_expr(F.col(col), mean, std)
    ks = list(cutoffs)
    row = df.agg(F.count(z).alias("n"), *[F.count_if(z >= F.lit(k)).alias(f"k{k}") for k in ks]).first()
    n = row["n"]
    if not n:
        return None, z
    for k in ks:
        if row[f"k{k}"] * 100 <= threshold_percent * n:
            return k, z
    return None, z


def adaptive_z_filter(df: DataFrame, col: str, threshold_percent: float = 1.0, cutoff_col: str | None = None) -> tuple[DataFrame, int | None]:
    """Drop rows whose z-score reaches the adaptive cutoff; rows with a null
    z always stay. With no qualifying cutoff every row stays."""
    k, z = adaptive_cutoff(df, col, threshold_percent)
    out = df if k is None else df.where(z.isNull() | (z < F.lit(k)))
    if cutoff_col:
        out = out.withColumn(cutoff_col, F.lit(k).cast("int"))
    return out, k
