"""The versions of keyed records, from all their deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _q(c: str) -> str:
    return f"`{c}`"


def version_history(df: DataFrame, key: str, time: str) -> DataFrame:
    """Each version of each ``key``, with the period in which it was valid.

    A delivery starts a version when any column but ``time`` differs from the
    delivery before it, nulls being equal to each other. Columns: ``key``,
    ``version`` (from 1), ``valid_from``, ``valid_to`` (null for the current one),
    ``changed_columns`` (names joined by commas, null for version 1), and the
    others. Copies of a delivery change nothing.

    A key with very many deliveries is first reduced to its changes within each
    hour; only those are brought together."""
    values = [c for c in df.columns if c not in (key, time)]

    def changes(rows: DataFrame, *within: Column) -> DataFrame:
        order = Window.partitionBy("key", *within).orderBy("time", "record")
        return rows.withColumn("before", F.lag("record").over(order)).filter(~F.col("before").eqNullSafe(F.col("record")))

    rows = df.select(F.col(_q(key)).alias("key"), F.col(_q(time)).alias("time"), F.struct(*[F.col(_q(c)).alias(c) for c in values]).alias("record"))
    rows = changes(changes(rows, F.date_trunc("hour", "time")))
    differ = [F.when(~F.col(f"before.{_q(c)}").eqNullSafe(F.col(f"record.{_q(c)}")), F.lit(c)) for c in values]
    order = Window.partitionBy("key").orderBy("time", "record")
    return rows.select(
        F.col("key").alias(key),
        F.row_number().over(order).alias("version"),
        F.col("time").alias("valid_from"),
        F.lead("time").over(order).alias("valid_to"),
        F.when(F.col("before").isNotNull(), F.array_join(F.array_compact(F.array(*differ)), ",")).alias("changed_columns"),
        "record.*",
    )
