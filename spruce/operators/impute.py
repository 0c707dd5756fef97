"""Imputation: constants, group modes, hot-deck draws and grid modes.

Group modes are fitted with two aggregates (count per group and value, then
the best value per group), both combined map-side, so a group holding a
third of the rows costs no more than a small one. The fitted table has one
row per group and joins back by broadcast when its size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spruce.operators.binning import bin_by_edges, quantile_edges
from spruce.operators.small import (
    COLLECT_MAX_ROWS,
    LITERAL_MAP_MAX,
    bounded_collect,
    local_table,
)


def impute_constant(df: DataFrame, col: str, value) -> DataFrame:
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(df.schema[col].dataType)))


def group_modes(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Most frequent non-null ``value`` per group (groups with a null key are
    skipped); ties go to the smallest value."""
    present = df.where(F.col(value).isNotNull())
    for g in groups:
        present = present.where(F.col(g).isNotNull())
    counts = present.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("__n"))
    best = F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).alias("v")))
    return counts.groupBy(*groups).agg(best["v"].alias("__mode"))


def fit_text_modes(df: DataFrame, specs: Sequence[tuple[str, str, Sequence[str]]]) -> dict[tuple[str, str], list | None]:
    """Modes of several text columns, each within the groups of one text
    column, fitted in one pass: rows are unpivoted to (value column, group,
    value) and counted once. ``specs`` holds ``(value, group, sentinels)``;
    sentinels count as missing. Returns, per ``(value, group)``, the rows
    ``(group, mode)`` or None when there are too many groups to collect."""
    entries = []
    for i, (value, group, sentinels) in enumerate(specs):
        v = F.col(value)
        if sentinels:
            v = F.when(~v.isin(list(sentinels)), v)
        entries.append(F.struct(F.lit(i).alias("s"), F.col(group).cast("string").alias("g"), v.cast("string").alias("v")))
    cells = df.select(F.explode(F.array(*entries)).alias("x")).select("x.*")
    counts = cells.where(F.col("g").isNotNull() & F.col("v").isNotNull()).groupBy("s", "g", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("s", "g").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v")))["v"].alias("mode"))
    rows = bounded_collect(best, COLLECT_MAX_ROWS)
    out: dict[tuple[str, str], list | None] = {}
    for i, (value, group, _) in enumerate(specs):
        out[(value, group)] = None if rows is None else [(r["g"], r["mode"]) for r in rows if r["s"] == i]
    return out


def impute_group_mode(
    df: DataFrame, value: str, groups: Sequence[str], sentinels: Sequence[str] = (), fitted: list | None = None
) -> DataFrame:
    """Fill nulls (and ``sentinels``, which first become null) in ``value``
    with the mode of the row's group. A null group key, or a group with no
    non-null value, leaves the row null; non-null values never change.
    ``fitted`` passes modes already fitted by ``fit_text_modes``."""
    if sentinels:
        df = df.withColumn(value, F.when(~F.col(value).isin(list(sentinels)), F.col(value)))
    modes = group_modes(df, value, groups)
    if fitted is not None and len(groups) == 1:
        rows = [Row(**{groups[0]: g, "__mode": m}) for g, m in fitted]
    else:
        rows = bounded_collect(modes, COLLECT_MAX_ROWS)
    if rows is not None and len(rows) <= LITERAL_MAP_MAX:
        # Few groups: the fitted modes become a literal map, so filling is a
        # projection with no join at all.
        if not rows:
            return df
        if len(groups) == 1:
            key = F.col(groups[0])
            entries = [x for r in rows for x in (F.lit(r[groups[0]]), F.lit(r["__mode"]))]
        else:
            types = {g: df.schema[g].dataType for g in groups}
            key = F.struct(*[F.col(g).alias(g) for g in groups])
            entries = [
                x
                for r in rows
                for x in (F.struct(*[F.lit(r[g]).cast(types[g]).alias(g) for g in groups]), F.lit(r["__mode"]))
            ]
        return df.withColumn(value, F.coalesce(F.col(value), F.try_element_at(F.create_map(*entries), key)))
    # More groups: a broadcast of the collected modes when they were small
    # enough to collect, else a shuffle join against the distributed fit.
    modes = F.broadcast(local_table(df.sparkSession, rows, modes.schema)) if rows is not None else modes
    joined = df.join(modes, list(groups), "left")
    return joined.select(*[F.coalesce(F.col(value), F.col("__mode")).alias(value) if c == value else F.col(c) for c in df.columns])


def no_nulls(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return cond


def impute_hot_deck(
    df: DataFrame,
    value: str,
    donors: Column,
    hash_columns: Sequence[str],
    seed: int = 42,
    complete_donors: bool = True,
    donor_counts: list[tuple] | None = None,
) -> DataFrame:
    """Fill nulls in ``value`` with a draw from the donor rows.

    Donors are the rows where ``donors`` holds, ``value`` is non-null and
    (with ``complete_donors``) no column is null. Each null row draws one
    donor uniformly with replacement, so a value is drawn with its share
    among donors. The draw is a seeded hash of ``hash_columns``: repeatable,
    and equal for rows equal on those columns. Donor counts per value are
    accumulated in value order into ranges ``[lo, hi)``; the row takes the
    value whose range holds ``hash mod donors``. No donors: stays null.
    ``donor_counts`` passes ``(value, donors)`` pairs already counted.
    """
    cond = donors & F.col(value).isNotNull()
    if complete_donors:
        cond = cond & no_nulls(df.columns)
    counts = df.where(cond).groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    rows = donor_counts if donor_counts is not None else bounded_collect(counts, COLLECT_MAX_ROWS)
    if rows is not None:
        rows = sorted((r[0], r[1]) for r in rows)
        total = sum(n for _, n in rows)
        if total == 0:
            return df
        draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in hash_columns]), F.lit(total))
        bounds, acc = [], 0
        for _, n in rows:
            acc += n
            bounds.append(acc)
        if len(rows) <= 64:
            # A CASE chain over the range bounds keeps the projection in
            # whole-stage code generation.
            picked = F.when(draw < F.lit(bounds[0]), F.lit(rows[0][0]))
            for (v, _), b in zip(rows[1:], bounds[1:]):
                picked = picked.when(draw < F.lit(b), F.lit(v))
        else:
            # index of the first range whose upper bound exceeds the draw
            idx = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= draw))
            picked = F.element_at(F.array(*[F.lit(v) for v, _ in rows]), idx + 1)
        return df.withColumn(value, F.coalesce(F.col(value), picked))
    return _hot_deck_by_join(df, value, counts, hash_columns, seed)


def _hot_deck_by_join(df: DataFrame, value: str, counts: DataFrame, hash_columns: Sequence[str], seed: int) -> DataFrame:
    """The hot deck for donor vocabularies too large to collect: ranges are
    cut into equal-width buckets of the draw space and joined on the bucket,
    an equi-join followed by the exact range test."""
    from pyspark.sql import Window

    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranges = counts.select(value, (F.sum("__n").over(w) - F.col("__n")).alias("lo"), F.sum("__n").over(w).alias("hi"))
    total = ranges.agg(F.max("hi")).first()[0]
    n_ranges = ranges.count()
    if not total:
        return df
    width = max(1, total // max(n_ranges, 1))
    exploded = ranges.select(
        F.col(value).alias("__v"), "lo", "hi",
        F.explode(F.sequence(F.floor(F.col("lo") / width), F.floor((F.col("hi") - 1) / width))).alias("__b"),
    )
    draw = F.pmod(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in hash_columns]), F.lit(total))
    missing = df.where(F.col(value).isNull()).withColumn("__d", draw).withColumn("__b", F.floor(F.col("__d") / width))
    filled = missing.join(exploded, "__b").where((F.col("__d") >= F.col("lo")) & (F.col("__d") < F.col("hi")))
    filled = filled.select(*[F.col("__v").alias(value) if c == value else F.col(f"`{c}`") for c in df.columns])
    return df.where(F.col(value).isNotNull()).unionByName(filled)


def grid_cells(df: DataFrame, lat: str, lon: str, q: int = 10) -> tuple[Column, Column]:
    """Decile cell expressions ``(lat_bin, lon_bin)`` fitted on ``df``."""
    edges = quantile_edges(df, [lat, lon], q)
    return bin_by_edges(F.col(lat), edges[lat]), bin_by_edges(F.col(lon), edges[lon])


def impute_grid_mode(df: DataFrame, value: str, lat: str, lon: str, q: int = 10, sentinels: Sequence[str] = ()) -> DataFrame:
    """Fill nulls (and ``sentinels``) in ``value`` with the mode of the row's
    cell in a ``q`` x ``q`` grid of latitude and longitude quantile bins."""
    lat_bin, lon_bin = grid_cells(df, lat, lon, q)
    cells = df.withColumns({"__lat_bin": lat_bin, "__lon_bin": lon_bin})
    filled = impute_group_mode(cells, value, ["__lat_bin", "__lon_bin"], sentinels)
    return filled.drop("__lat_bin", "__lon_bin")
