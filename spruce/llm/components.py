"""Connected components of a graph that only its edges describe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to its least neighbour.

    The least neighbour is an aggregate that Spark combines before the shuffle.
    There is one for each node, too many to broadcast even where their bytes
    compress well, so it is joined by a shuffle; of a hub with very many edges,
    Spark divides the join among several tasks."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if larger:
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        tied = both.filter("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        down = both.filter("b < a")
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        tied = down.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return tied.filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, where the
    component is its smallest node.

    Alternates large-star and small-star rounds until every node points at its
    component; each round is written to the shared checkpoint folder. Edges may
    repeat, in either direction; no edges give no rows."""
    edges = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        edges = materialize(_stars(_stars(edges, larger=True), larger=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
