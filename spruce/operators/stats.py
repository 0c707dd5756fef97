"""Statistics over columns: chi-square tests of missingness, skewness,
correlation, box-plot statistics, histograms and kernel density.

Each is one or two aggregates over the table; what is derived afterwards
works on the aggregated result, whose size does not grow with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spruce.functions.stats import chi2_p_value
from spruce.operators.quantiles import exact_quantiles
from spruce.operators.small import local_table


def missingness_chi_square(df: DataFrame, flags: Sequence[tuple[str, Column]], columns: Sequence[str], alpha: float = 0.0001) -> DataFrame:
    """Pearson chi-square test of each missingness flag against each column.

    For every (flag, column): the 2 x c table of flag by the column's
    non-null values, empty cells counting 0; expected ``row x col / N``;
    ``dof = (r - 1)(c - 1)`` over observed levels; Yates' correction (each
    deviation shrunk by 0.5, not past zero) at one degree of freedom; dof 0
    gives statistic 0 and p 1. ``dependent`` is ``p < alpha``.

    The rows are unpivoted once to (flag, column, value, flagged) and counted;
    margins are windows over that small count table.
    """
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(fname).alias("flag"),
                    F.lit(c).alias("column_name"),
                    F.col(c).cast("string").alias("value"),
                    F.coalesce(test, F.lit(False)).alias("flagged"),
                )
                for fname, test in flags
                for c in columns
            ]
        )
    )
    counts = (
        df.select(cells.alias("x"))
        .select("x.*")
        .where(F.col("value").isNotNull())
        .groupBy("flag", "column_name", "value")
        .agg(F.count_if("flagged").alias("o1"), F.count_if(~F.col("flagged")).alias("o0"))
    )
    w = Window.partitionBy("flag", "column_name")
    t = counts.select(
        "*",
        F.sum("o1").over(w).alias("r1"),
        F.sum("o0").over(w).alias("r0"),
        F.count(F.lit(1)).over(w).alias("c"),
    ).withColumn("n", F.col("r1") + F.col("r0"))
    t = t.withColumn("rows_seen", (F.col("r1") > 0).cast("int") + (F.col("r0") > 0).cast("int"))
    t = t.withColumn("dof", ((F.col("rows_seen") - 1) * (F.col("c") - 1)).cast("int"))
    a = F.when(F.col("dof") == 1, F.lit(0.5)).otherwise(F.lit(0.0))
    col_total = F.col("o1") + F.col("o0")

    def term(o: str, r: str) -> Column:
        e = F.col(r) * col_total / F.col("n")
        dev = F.greatest(F.abs(F.col(o) - e) - a, F.lit(0.0))
        return F.when(e > 0, dev * dev / e).otherwise(F.lit(0.0))

    t = t.withColumn("contrib", term("o1", "r1") + term("o0", "r0"))
    stat = t.groupBy("flag", "column_name").agg(F.sum("contrib").alias("chi2"), F.first("dof").alias("dof"))
    stat = stat.withColumn("chi2", F.when(F.col("dof") > 0, F.col("chi2")).otherwise(F.lit(0.0)))
    with_p = stat.withColumn("p_value", chi2_p_value(F.col("chi2"), F.col("dof")))
    return with_p.select("flag", "column_name", "chi2", "dof", "p_value", (F.col("p_value") < F.lit(alpha)).alias("dependent"))


def skewness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected sample skewness per column: ``g1 sqrt(n(n-1)) / (n-2)``
    with ``g1 = m3 / m2^1.5``; null for n < 3, 0 for a constant column."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}")]
    first = df.agg(*aggs).first()
    moments = []
    for i, c in enumerate(columns):
        mean = first[f"m{i}"]
        d = F.col(c).cast("double") - F.lit(mean if mean is not None else 0.0)
        moments += [F.avg(d * d).alias(f"a{i}"), F.avg(d * d * d).alias(f"b{i}")]
    row = df.agg(*moments).first()
    out = []
    for i, c in enumerate(columns):
        n, m2, m3 = first[f"n{i}"], row[f"a{i}"], row[f"b{i}"]
        if n is None or n < 3 or m2 is None:
            val = None
        elif m2 == 0:
            val = 0.0
        else:
            g1 = m3 / m2**1.5
            val = g1 * math.sqrt(n * (n - 1)) / (n - 2)
        out.append((c, int(n or 0), val))
    return local_table(df.sparkSession, out, "column_name string, n bigint, skewness double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair, diagonal
    included; null with fewer than two complete rows or a constant column.
    Each row gives its values of every pair, and one short aggregate per pair
    sums them up: a single aggregate over all pairs would be too long to compile."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    values = [F.struct(F.lit(k).alias("pair"), *[F.col(f"`{c}`").cast("double").alias(n) for n, c in zip("xy", p)]) for k, p in enumerate(pairs)]
    complete = df.select(F.explode(F.array(*values)).alias("v")).select("v.*").filter("x is not null and y is not null")
    sums = complete.groupBy("pair").agg(
        F.count("*").alias("n"), F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy")
    )
    denom = F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when((F.col("n") >= 2) & (denom > 0), F.col("sxy") / denom)
    r = F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)
    names = [
        F.struct(F.lit(k).alias("pair"), F.lit(a).alias("column_a"), F.lit(b).alias("column_b"))
        for k, p in enumerate(pairs)
        for a, b in sorted({p, p[::-1]})
    ]
    ordered = df.sparkSession.range(1).select(F.inline(F.array(*names)))
    return ordered.join(F.broadcast(sums.select("pair", r.alias("corr"))), "pair", "left").drop("pair")


def box_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Quartiles, whiskers (the most extreme values within 1.5 IQR of the
    quartiles) and the number of values outside the whiskers, per column."""
    qs = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(columns):
        q1, _, q3 = qs[c]
        x = F.col(c).cast("double")
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"lo{i}"), F.lit(None).cast("double").alias(f"hi{i}")]
            continue
        iqr = q3 - q1
        lo_fence, hi_fence = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        aggs += [
            F.min(F.when(x >= F.lit(lo_fence), x)).alias(f"lo{i}"),
            F.max(F.when(x <= F.lit(hi_fence), x)).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).first()
    aggs2 = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        aggs2.append(F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}") if lo is not None else F.lit(0).alias(f"o{i}"))
    outl = df.agg(*aggs2).first()
    out = []
    for i, c in enumerate(columns):
        q1, med, q3 = qs[c]
        iqr = None if q1 is None else q3 - q1
        out.append((c, q1, med, q3, iqr, row[f"lo{i}"], row[f"hi{i}"], int(outl[f"o{i}"] or 0)))
    return local_table(
        df.sparkSession,
        out,
        "column_name string, q1 double, median double, q3 double, iqr double, lower_whisker double, upper_whisker double, outliers bigint",
    )


def histogram(df: DataFrame, col: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram with Freedman-Diaconis bin numbers: counts and
    density per bin, empty bins included; bins are left-closed except the
    last, which includes the maximum."""
    x = F.col(col).cast("double")
    row = df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    spark = df.sparkSession
    schema = "bin int, bin_start double, bin_end double, count bigint, density double"
    if not n:
        return local_table(spark, [], schema)
    q1, _, q3 = exact_quantiles(df, [col], [0.25, 0.5, 0.75])[col]
    iqr = q3 - q1
    if iqr > 0:
        width_fd = 2 * iqr * n ** (-1.0 / 3.0)
        b = int(math.ceil((hi - lo) / width_fd)) if hi > lo else 1
    else:
        b = int(math.floor(math.sqrt(n)))
    b = max(1, min(max_bins, b))
    width = (hi - lo) / b
    # Compared with the edges themselves: a quotient can round below its bin.
    idx = F.lit(0)
    for i in range(1, b if width > 0 else 1):
        idx = idx + (x >= F.lit(lo) + F.lit(i) * F.lit(width)).cast("int")
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    bins = spark.range(b).select(F.col("id").cast("int").alias("bin"))
    out = F.broadcast(bins).join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_start"),
        F.when(F.col("bin") == b - 1, F.lit(hi)).otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
    dens = F.col("count") / (F.lit(float(n)) * F.lit(width)) if width > 0 else F.lit(None).cast("double")
    return out.withColumn("density", dens)


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid from ``min - 3h`` to
    ``max + 3h`` with Scott's bandwidth ``h = s n^(-1/5)``.

    The values are first reduced to ``(value, count)``, so each grid point
    sums over distinct values only; the grid (fixed size) is broadcast.
    """
    x = F.col(col).cast("double")
    row = df.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    n, s, lo, hi = row["n"], row["s"], row["lo"], row["hi"]
    spark = df.sparkSession
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    if not n or s is None or s == 0:
        return grid.select("point", F.lit(None).cast("double").alias("x"), F.lit(None).cast("double").alias("density"))
    h = s * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    values = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    at_points = values.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    at_points = at_points.withColumn("x", F.lit(start) + F.col("point") * F.lit(step))
    dens = at_points.groupBy("point", "x").agg(
        (F.sum(F.col("w") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / F.lit(2 * h * h))) * F.lit(norm)).alias("density")
    )
    return dens.select(F.col("point").cast("int").alias("point"), "x", "density")
