"""Local outlier factor (Breunig et al., 2000) on two numeric columns.

Rows are first collapsed to distinct points with a weight (their number of
copies). Neighbours are searched in a grid: a point is compared only with
points in the cells around its own. A point whose k-th neighbour lies within
the searched radius is resolved; the others search again with the radius
doubled. No step pairs every point with every other. Rows of a point with very
many copies are not shuffled to get their score.

A point's neighbours are its own other copies, then other points ordered by
(distance, x, y), taken until their weights reach k (the last one
contributing only what is needed, as when copies are separate samples);
``kdist(p)`` is the distance of the last one taken. Then
``reach(p, q) = max(kdist(q), d(p, q))``,
``lrd(p) = 1 / (weighted mean reach + 1e-10)`` and
``score(p) = weighted mean of lrd(q) / lrd(p)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spruce.session import materialize

#: Points with this many rows get their score by broadcast. At most one row in this
#: many is such a point, so the broadcast table stays small.
HOT_ROWS = 1_000_000


def local_outlier_factor(df: DataFrame, key: str, x: str, y: str, k: int = 20, threshold: float = 1.5) -> DataFrame:
    """``(key, score, is_outlier)`` for rows with both coordinates."""
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        key, F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py")
    )
    pts = rows.groupBy("px", "py").agg(F.count(F.lit(1)).alias("pw"))
    st = pts.agg(
        F.count(F.lit(1)).alias("D"), F.min("px").alias("x0"), F.max("px").alias("x1"), F.min("py").alias("y0"), F.max("py").alias("y1")
    ).first()
    if not st["D"]:
        return rows.select(key, F.lit(None).cast("double").alias("score"), F.lit(None).cast("boolean").alias("is_outlier"))
    extent = max(st["x1"] - st["x0"], st["y1"] - st["y0"], 1e-9)
    per_side = max(1, int(math.floor(math.sqrt(st["D"] / k))))
    cell = extent / per_side
    pts = pts.select(
        "px", "py", "pw",
        F.floor((F.col("px") - F.lit(st["x0"])) / F.lit(cell)).cast("long").alias("cx"),
        F.floor((F.col("py") - F.lit(st["y0"])) / F.lit(cell)).cast("long").alias("cy"),
    )
    pts = materialize(pts, "lof_points")
    pending = pts
    done = []
    radius = 1
    while True:
        full = radius >= per_side + 1
        nb = materialize(_neighbours_for(pts, pending, cell, k, radius, full), "lof_neighbours")
        resolved = nb.where("resolved")
        done.append(resolved)
        if full:
            break
        pending = pending.join(resolved.select("px", "py").distinct(), ["px", "py"], "left_anti")
        pending = materialize(pending, "lof_pending")
        if pending.limit(1).count() == 0:
            break
        radius *= 2
    neigh = done[0]
    for d in done[1:]:
        neigh = neigh.unionByName(d)
    kd = neigh.select(F.col("px").alias("qx"), F.col("py").alias("qy"), F.col("kdist").alias("qk")).distinct()
    reach = neigh.join(kd, ["qx", "qy"]).withColumn("reach", F.greatest(F.col("qk"), F.col("d")))
    lrd = reach.groupBy("px", "py").agg(
        (F.lit(1.0) / (F.sum(F.col("tw") * F.col("reach")) / F.sum("tw") + F.lit(1e-10))).alias("lrd")
    )
    lrd = materialize(lrd, "lof_lrd")
    lrd_q = lrd.select(F.col("px").alias("qx"), F.col("py").alias("qy"), F.col("lrd").alias("lrd_q"))
    score = (
        neigh.join(lrd_q, ["qx", "qy"])
        .groupBy("px", "py")
        .agg((F.sum(F.col("tw") * F.col("lrd_q")) / F.sum("tw")).alias("mean_lrd_q"))
        .join(lrd, ["px", "py"])
        .select("px", "py", (F.col("mean_lrd_q") / F.col("lrd")).alias("score"))
    )
    score = materialize(score, "lof_scores")
    hot = F.broadcast(score.join(pts.where(F.col("pw") >= HOT_ROWS).select("px", "py"), ["px", "py"]))
    others = rows.join(hot.select("px", "py"), ["px", "py"], "left_anti").join(score, ["px", "py"], "left")
    out = rows.join(hot, ["px", "py"]).unionByName(others)
    return out.select(key, "score", (F.col("score") > F.lit(threshold)).alias("is_outlier"))


def _neighbours_for(pts: DataFrame, pending: DataFrame, cell: float, k: int, radius: int, full: bool) -> DataFrame:
    """Neighbours of the pending points among all points within ``radius``
    cells, cut at weight k; ``resolved`` tells whether the cut is exact."""
    r = radius
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(-r, r + 1) for j in range(-r, r + 1)])
    probe = pending.select("px", "py", "pw", "cx", "cy", F.explode(offsets).alias("o")).select(
        "px", "py", "pw", (F.col("cx") + F.col("o.i")).alias("ncx"), (F.col("cy") + F.col("o.j")).alias("ncy")
    )
    others = pts.select(
        F.col("px").alias("qx"), F.col("py").alias("qy"), F.col("pw").alias("qw"), F.col("cx").alias("ncx"), F.col("cy").alias("ncy")
    )
    cand = probe.join(others, ["ncx", "ncy"]).where((F.col("qx") != F.col("px")) | (F.col("qy") != F.col("py")))
    cand = cand.select(
        "px", "py", "qx", "qy", "qw", F.sqrt(F.pow(F.col("qx") - F.col("px"), 2) + F.pow(F.col("qy") - F.col("py"), 2)).alias("d")
    )
    copies = pending.where(F.col("pw") > 1).select(
        "px", "py", F.col("px").alias("qx"), F.col("py").alias("qy"), (F.col("pw") - 1).alias("qw"), F.lit(0.0).alias("d")
    )
    allc = cand.unionByName(copies)
    w = Window.partitionBy("px", "py").orderBy("d", "qx", "qy").rowsBetween(Window.unboundedPreceding, 0)
    ranked = allc.withColumn("cum", F.sum("qw").over(w))
    taken = ranked.where(F.col("cum") - F.col("qw") < k).withColumn(
        "tw", F.least(F.col("qw"), F.lit(k) - (F.col("cum") - F.col("qw")))
    )
    per_p = taken.groupBy("px", "py").agg(F.max("d").alias("kdist"), F.sum("tw").alias("got"))
    per_p = per_p.withColumn("resolved", F.lit(full) | ((F.col("got") >= k) & (F.col("kdist") <= F.lit(radius * cell))))
    return taken.join(per_p, ["px", "py"]).select("px", "py", "qx", "qy", "tw", "d", "kdist", "resolved")
