"""Keyed merges and duplicate handling.

All of these are aggregates, not windows: Spark combines rows of the same
key or copy group inside each partition before the shuffle, so a key or
group that holds a large share of the rows is reduced map-side instead of
landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.operators.small import BROADCAST_MAX_ROWS
from spruce.session import materialize


def _q(c: str) -> str:
    return f"`{c}`"


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value.

    Rows tying on ``(key, order)`` are resolved by comparing the remaining
    columns, so the choice never depends on partitioning.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(_q(order)).alias(order), *[F.col(_q(c)).alias(c) for c in rest])).alias("__r")
    latest = df.groupBy(key).agg(best)
    return latest.select(*[F.col(key) if c == key else F.col(f"__r.{_q(c)}").alias(c) for c in df.columns])


def reduce_repeated(
    df: DataFrame, columns: Sequence[str], reduce: Callable[[DataFrame], DataFrame], max_repeated: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """``reduce(df)``, for a ``reduce`` that merges only rows equal in ``columns``
    and leaves every other row as it is.

    Rows that are alone in a hash of ``columns`` have nothing to merge with, so
    they are neither shuffled nor sorted. Rows that share a hash by chance go
    through ``reduce``, which compares the values themselves. With more than
    ``max_repeated`` shared hashes all rows do."""
    shared = F.xxhash64(*[F.col(_q(c)) for c in columns])
    counted = df.groupBy(shared.alias("__hash")).agg(F.count(F.lit(1)).alias("__n"))
    repeated = materialize(counted.where(F.col("__n") > 1).select("__hash"), "repeated")
    if repeated.count() > max_repeated:
        return reduce(df)
    repeated = F.broadcast(repeated)
    alone = df.join(repeated, shared == F.col("__hash"), "left_anti")
    return alone.unionByName(reduce(df.join(repeated, shared == F.col("__hash"), "left_semi")))


def merge_latest(target: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Upsert ``batch`` into ``target``: a delivered row replaces its key's
    stored row only when it is later. Re-applying a batch changes nothing."""
    return latest_per_key(target.unionByName(batch), key, order)


def find_duplicates(df: DataFrame, key: str, exclude: Sequence[str]) -> DataFrame:
    """Rows that belong to a group of two or more copies.

    Rows are copies when equal in every column outside ``key`` and
    ``exclude``, nulls equal to nulls. Output: ``key``, ``copies`` (the
    group's size) and ``is_first`` (true for the group's smallest key).
    Groups are counted by aggregation; only groups with copies are joined
    back, by a null-safe match on every compared column.
    """
    subset = [c for c in df.columns if c != key and c not in exclude]
    groups = (
        df.groupBy(*subset)
        .agg(F.count(F.lit(1)).alias("copies"), F.min(key).alias("__first"))
        .where(F.col("copies") >= 2)
    )
    renamed = groups.select(*[F.col(_q(c)).alias(f"__g{i}") for i, c in enumerate(subset)], "copies", "__first")
    cond = [df[_q(c)].eqNullSafe(renamed[f"__g{i}"]) for i, c in enumerate(subset)]
    return df.join(renamed, cond, "inner").select(
        F.col(key), F.col("copies"), (F.col(key) == F.col("__first")).alias("is_first")
    )


def drop_duplicates(df: DataFrame, key: str, exclude: Sequence[str], copies_col: str | None = None) -> DataFrame:
    """One row per copy group: the row with the smallest ``key``.

    Copies are rows equal in every column outside ``key`` and ``exclude``,
    nulls counting as equal. The kept row carries its own ``exclude``
    values. With ``copies_col`` the group's size is added. Idempotent, and
    independent of row order and partitioning.
    """
    subset = [c for c in df.columns if c != key and c not in exclude]
    carried = [key, *[c for c in df.columns if c in exclude]]
    first = F.min(F.struct(*[F.col(_q(c)).alias(c) for c in carried])).alias("__r")
    aggs = [first]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    grouped = df.groupBy(*[F.col(_q(c)) for c in subset]).agg(*aggs)
    cols = [F.col(f"__r.{_q(c)}").alias(c) if c in carried else F.col(_q(c)) for c in df.columns]
    if copies_col:
        cols.append(F.col(copies_col))
    return grouped.select(*cols)
