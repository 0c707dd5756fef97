"""Clusters of points on a square grid, by the Getis-Ord statistic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.session import materialize

#: A neighbourhood whose score is at least this is a hotspot (99 percent, two-sided).
SIGNIFICANT = 2.58


def grid_hotspots(points: DataFrame, east: str, north: str, size: float) -> DataFrame:
    """``(cell_east, cell_north, points, nearby, z_score, is_hotspot)`` of every cell of
    ``size`` that holds a point. ``nearby`` counts the points in the cell and the
    eight around it; ``z_score`` compares them with what as many cells hold on
    average. Points without finite coordinates are left out.

    Points are counted per cell before anything else, so a crowded cell is one
    row; each cell then adds its count to its neighbours."""

    def cell(c: str):
        finite = F.when(~F.isnan(c) & (F.abs(c) != float("inf")), F.col(c))
        return F.floor(finite / size)

    placed = points.select(cell(east).alias("cell_east"), cell(north).alias("cell_north")).dropna()
    cells = materialize(placed.groupBy("cell_east", "cell_north").agg(F.count(F.lit(1)).alias("points")), "cells")
    n, mean, deviation = cells.agg(F.count(F.lit(1)), F.avg("points"), F.stddev_pop("points")).first()
    steps = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    spread = cells.withColumn("step", F.explode(steps))
    around = spread.groupBy((F.col("cell_east") + F.col("step.x")).alias("cell_east"), (F.col("cell_north") + F.col("step.y")).alias("cell_north")).agg(
        F.max(F.when((F.col("step.x") == 0) & (F.col("step.y") == 0), F.col("points"))).alias("points"),
        F.sum("points").alias("nearby"),
        F.count(F.lit(1)).alias("k"),
    )
    k, total = F.col("k"), F.lit(float(n))
    divisor = F.lit(deviation or 0.0) * F.sqrt((total * k - k * k) / max(n - 1, 1))
    z = F.when(F.lit(n > 1) & (divisor > 0), (F.col("nearby") - F.lit(mean or 0.0) * k) / divisor)
    found = around.filter(F.col("points").isNotNull()).withColumn("z_score", z)
    return found.select("cell_east", "cell_north", "points", "nearby", "z_score", F.coalesce(F.col("z_score") >= SIGNIFICANT, F.lit(False)).alias("is_hotspot"))
