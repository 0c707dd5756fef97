"""Profiling operators: shape, missing values, distinct values, summaries,
frequencies, shares and cross tabulations.

Every per-column profile is one aggregate over the table followed by an
unpivot of the single result row, so the table is scanned once however many
columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spruce.operators.quantiles import exact_quantiles
from spruce.operators.small import local_table


def _unpivot_row(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``data_type`` (Spark's type name),
    ``non_null`` and the table's ``rows``."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(cols)])
    return _unpivot_row(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("long").alias("non_null"),
                F.col("__rows").cast("long").alias("rows"),
            )
            for i, c in enumerate(cols)
        ],
    )


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``missing_percent``, 100 times nulls over rows.
    Only true nulls count; sentinel texts are values here."""
    prof = table_profile(df)
    return prof.select(
        "column_name",
        F.try_divide((F.col("rows") - F.col("non_null")) * 100.0, F.col("rows").cast("double")).alias("missing_percent"),
    )


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct value of each listed column with its frequency, null
    being one value. Values are compared as exact text."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.column_name", "p.value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _exact_text(df: DataFrame, c: str) -> Column:
    """A text form of a value that is equal exactly when the values are equal
    in the column's own type (adding 0.0 folds -0.0 into 0.0, as Spark's
    grouping does; distinct doubles print differently)."""
    x = F.col(f"`{c}`")
    if df.schema[c].dataType.typeName() in ("double", "float"):
        x = x + F.lit(0.0)
    if df.schema[c].dataType.typeName() == "timestamp":  # local text repeats when clocks go back
        x = F.unix_micros(x)
    return x.cast("string")


def distinct_counts(df: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Distinct non-null values per column, compared in the column's own type.

    The exact count unpivots rows to ``(column, value)`` pairs and runs one
    distinct aggregate over them, which Spark combines map-side.
    ``approximate`` keeps one HyperLogLog sketch per column instead
    (``hll_sketch_agg`` with ``2^lg_k`` buckets, about 0.8 percent relative
    error at the default), so nothing but the sketches is shuffled.
    """
    cols = df.columns
    if approximate:
        agg = df.agg(
            *[
                F.hll_sketch_estimate(F.hll_sketch_agg(_exact_text(df, c), lg_k)).cast("double").alias(f"c{i}")
                for i, c in enumerate(cols)
            ]
        )
        return _unpivot_row(
            agg,
            [
                F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(f"c{i}"), F.lit(0.0)).alias("distinct"))
                for i, c in enumerate(cols)
            ],
        )
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), _exact_text(df, c).alias("v")) for i, c in enumerate(cols)]))
    counts = (
        df.select(pairs.alias("p"))
        .select("p.i", "p.v")
        .where(F.col("v").isNotNull())
        .distinct()
        .groupBy("i")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = local_table(df.sparkSession, [(i, c) for i, c in enumerate(cols)], "i int, column_name string")
    return F.broadcast(names).join(counts, "i", "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("distinct")
    )


def describe(df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max of each
    column's non-null values (all but count as doubles).

    Exact quartiles interpolate linearly at ``p (n - 1)``. ``approximate``
    uses ``percentile_approx`` instead, whose rank error is at most
    ``n / accuracy``.
    """
    probs = [0.25, 0.5, 0.75]
    base_aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        base_aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
        if approximate:
            base_aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"q{i}"))
    agg = df.agg(*base_aggs)
    if not approximate:
        qs = exact_quantiles(df, list(columns), probs)
        agg = agg.select(
            "*",
            *[
                F.array(*[F.lit(v).cast("double") for v in qs[c]]).alias(f"q{i}")
                for i, c in enumerate(columns)
            ],
        )
    return _unpivot_row(
        agg,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("long").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"std{i}").alias("std"),
                F.col(f"min{i}").alias("min"),
                F.col(f"q{i}")[0].cast("double").alias("q25"),
                F.col(f"q{i}")[1].cast("double").alias("q50"),
                F.col(f"q{i}")[2].cast("double").alias("q75"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ],
    )


def value_counts(df: DataFrame, col: str, count_name: str = "rows", share_name: str | None = "share", dropna: bool = True) -> DataFrame:
    """Frequency of each value of ``col`` and its share of the counted rows.
    The total is a window over the grouped result (one row per distinct
    value of a categorical column), never over the table's rows."""
    src = df.where(F.col(col).isNotNull()) if dropna else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    if share_name is None:
        return counts
    total = F.sum(count_name).over(Window.partitionBy(F.lit(1)))
    return counts.withColumn(share_name, F.col(count_name) / total)


def group_percentages(df: DataFrame, group: str, cls: str, name: str = "percent") -> DataFrame:
    """Percentage of each observed class within each group; rows with a null
    group or class are left out, and unobserved pairs are absent."""
    pairs = (
        df.where(F.col(group).isNotNull() & F.col(cls).isNotNull())
        .groupBy(group, cls)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    per_group = F.sum("__n").over(Window.partitionBy(group))
    return pairs.select(group, cls, (F.col("__n") * 100.0 / per_group).alias(name))


def class_rate(df: DataFrame, group: str, cls: str, value: str, name: str = "percent") -> DataFrame:
    """Percentage of rows with ``cls == value`` among rows with a non-null
    ``cls``, per non-null group; groups without such a row are absent."""
    agg = (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count_if(F.col(cls) == F.lit(value)).alias("__hits"), F.count(F.col(cls)).alias("__n"))
    )
    return agg.where(F.col("__hits") > 0).select(group, (F.col("__hits") * 100.0 / F.col("__n")).alias(name))


def crosstab(df: DataFrame, row: str, col: str, levels: Sequence[str] | None = None) -> DataFrame:
    """Zero-filled count matrix: one row per observed ``row`` value, one
    bigint column per ``col`` level. Rows with a null in either are left
    out. Passing ``levels`` avoids a pass to discover them."""
    src = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    if levels is None:
        levels = sorted(r[0] for r in src.select(col).distinct().collect())
    counts = src.groupBy(row).pivot(col, list(levels)).agg(F.count(F.lit(1)))
    return counts.select(row, *[F.coalesce(F.col(f"`{v}`"), F.lit(0)).cast("long").alias(v) for v in levels])


def group_mean_interval(df: DataFrame, group: str, value: str, z: float = 1.96) -> DataFrame:
    """Per non-null group: ``n`` non-null values, ``mean``, sample ``sd`` (null
    when n < 2) and the normal interval ``mean -/+ z sd / sqrt(n)``."""
    agg = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.col(value)).alias("n"), F.avg(F.col(value)).alias("mean"), F.stddev_samp(F.col(value)).alias("sd")
    )
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    return agg.select(group, "n", "mean", "sd", (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"))


def missing_rate_by_group(df: DataFrame, targets: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """For each ``(target name, group column, missing test)``: one row per
    non-null group value with ``missing_percent``. All targets share one
    scan: rows are unpivoted to (target, group value, missing) first."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("target"),
                    F.col(group).cast("string").alias("group_value"),
                    test.alias("missing"),
                )
                for name, group, test in targets
            ]
        )
    )
    return (
        df.select(pairs.alias("p"))
        .select("p.*")
        .where(F.col("group_value").isNotNull())
        .groupBy("target", "group_value")
        .agg((F.avg(F.col("missing").cast("double")) * 100.0).alias("missing_percent"))
    )


def missing_counts_by_group(df: DataFrame, group: str, missing: Column) -> DataFrame:
    """Per non-null group with any missing value: ``missing`` and
    ``available`` row counts."""
    agg = df.where(F.col(group).isNotNull()).groupBy(group).agg(
        F.count_if(missing).alias("missing"), F.count_if(~missing).alias("available")
    )
    return agg.where(F.col("missing") > 0)


def missingness_contrast(df: DataFrame, value: str, missing: Column, names: tuple[str, str, str]) -> DataFrame:
    """Distribution of ``value`` where ``missing`` is true, false, and over
    all rows, one row per value: each share is the value's rows over the
    subset's counted rows; 0 when absent from a non-empty subset, null when
    the subset is empty. One aggregate with conditional counts."""
    counted = df.where(F.col(value).isNotNull()).select(F.col(value), missing.alias("__m"))
    per = counted.groupBy(value).agg(
        F.count_if(F.col("__m")).alias("a"), F.count_if(~F.col("__m")).alias("b"), F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy(F.lit(1))
    n_miss, n_pres, n_all = names
    return per.select(
        value,
        F.try_divide(F.col("a").cast("double"), F.when(F.sum("a").over(w) > 0, F.sum("a").over(w))).alias(n_miss),
        F.try_divide(F.col("b").cast("double"), F.when(F.sum("b").over(w) > 0, F.sum("b").over(w))).alias(n_pres),
        F.try_divide(F.col("c").cast("double"), F.when(F.sum("c").over(w) > 0, F.sum("c").over(w))).alias(n_all),
    )


def count_by(df: DataFrame, col: Column | str, name: str, count_name: str) -> DataFrame:
    """Rows per non-null value of an expression."""
    c = F.col(col) if isinstance(col, str) else col
    return df.select(c.alias(name)).where(F.col(name).isNotNull()).groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


__all__ = [
    "table_profile",
    "null_profile",
    "distinct_values",
    "distinct_counts",
    "describe",
    "value_counts",
    "group_percentages",
    "class_rate",
    "crosstab",
    "group_mean_interval",
    "missing_rate_by_group",
    "missing_counts_by_group",
    "missingness_contrast",
    "count_by",
]
