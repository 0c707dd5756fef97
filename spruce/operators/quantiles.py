"""Exact quantiles in a fixed number of passes, for any number of columns and ranks.

Values are reduced to distinct ones with their counts before the shuffle, and
sorted into ranges. The size of each range tells which one holds a rank; only
those ranges are read again, and only the values asked for reach the driver.

Quantiles are linearly interpolated between the order statistics at
positions ``p (n - 1)`` (0-based), as numpy, pandas and Spark's
``percentile`` define them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spruce.session import materialize


def _order_statistics(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> tuple[dict[int, int], dict[tuple[int, int], float]]:
    """The number of values of each column (by its place), and the value at each
    rank that ``probs`` need, by column and rank."""
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").cast("double").alias("x")) for i, c in enumerate(columns)]))
    counted = df.select(pairs.alias("p")).select("p.*").filter("x is not null").groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))
    ranges = materialize(counted.repartitionByRange("column", "x").withColumn("range", F.spark_partition_id()), "values")
    totals: dict[int, int] = {}
    starts = []
    for row in sorted(ranges.groupBy("column", "range").agg(F.sum("n").alias("n")).collect()):
        starts.append((row["column"], row["range"], totals.get(row["column"], 0), row["n"]))
        totals[row["column"]] = totals.get(row["column"], 0) + row["n"]
    ranks = {(c, r) for c, n in totals.items() for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    wanted = [(c, part, r, r - start) for c, part, start, n in starts for own, r in ranks if own == c and start <= r < start + n]
    if not wanted:
        return totals, {}
    wanted = df.sparkSession.createDataFrame(wanted, "column int, range int, rank long, place long")
    upto = F.sum("n").over(Window.partitionBy("column", "range").orderBy("x"))
    read = ranges.join(F.broadcast(wanted.select("column", "range").distinct()), ["column", "range"], "left_semi").withColumn("upto", upto)
    found = read.join(F.broadcast(wanted), ["column", "range"]).filter((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
    return totals, {(r["column"], r["rank"]): r["x"] for r in found.collect()}


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column's non-null values.

    Returns ``{column: [value per prob]}``; a column without values gives nulls."""
    totals, values = _order_statistics(df, columns, probs)
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(columns):
        out[c] = [None] * len(probs)
        for j, p in enumerate(probs if i in totals else ()):
            position = p * (totals[i] - 1)
            low, high = values[i, math.floor(position)], values[i, math.ceil(position)]
            out[c][j] = low if low == high else low + (position - math.floor(position)) * (high - low)
    return out
