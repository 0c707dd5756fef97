"""Relational operators: stacking sources, semi-joins, key translation,
join coverage, set difference, sorting with limits and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spruce.operators.small import checked_broadcast


def union_sources(sources: Sequence[tuple[DataFrame, dict[str, str]]], types: dict[str, str] | None = None) -> DataFrame:
    """Rename each source's columns to one schema and stack them, keeping
    duplicates. ``sources`` pairs a frame with ``{its column: output name}``."""
    frames = []
    for df, renames in sources:
        cols = []
        for src, dst in renames.items():
            c = F.col(src)
            if types and dst in types:
                c = c.cast(types[dst])
            cols.append(c.alias(dst))
        frames.append(df.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def semi_join(df: DataFrame, keys: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Rows of ``df`` whose ``left_on`` equals some ``right_on`` in ``keys``."""
    k = keys.select(F.col(right_on).alias("__k")).distinct()
    return df.join(k, F.col(left_on) == F.col("__k"), "left_semi")


def translate_key(df: DataFrame, key: str, mapping: DataFrame, value_col: str, code_col: str, new_key: str) -> DataFrame:
    """Keep rows of ``df`` whose ``key`` appears in ``mapping[value_col]`` and
    replace the key with the mapped ``code_col`` under the name ``new_key``.
    The mapping is a fitted vocabulary: broadcast when its size allows."""
    m = checked_broadcast(mapping.select(F.col(value_col).alias("__v"), F.col(code_col).alias(new_key)))
    other = [F.col(c) for c in df.columns if c != key]
    return df.join(m, F.col(key) == F.col("__v"), "inner").select(F.col(new_key), *other)


def except_keys(a: DataFrame, a_col: str, b: DataFrame, b_col: str) -> DataFrame:
    """Distinct non-null values of ``a_col`` that do not occur in ``b_col``."""
    left = a.select(F.col(a_col).alias("key")).where(F.col("key").isNotNull())
    right = b.select(F.col(b_col).alias("key"))
    return left.join(right, "key", "left_anti").distinct()


def join_coverage(facts: DataFrame, fact_key: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """How an inner join of ``facts`` to ``dim`` on the key would go.

    One row: ``codes`` (distinct non-null fact keys), ``unmatched_codes``
    (those with no dimension row), ``rows``, ``rows_kept`` (facts whose key
    has a dimension row), ``rows_lost`` and ``lost_share``. Works on key
    counts, so the fact table is aggregated once and never joined row by row.
    """
    per_key = facts.groupBy(F.col(fact_key).alias("key")).agg(F.count(F.lit(1)).alias("n"))
    dim_keys = dim.select(F.col(dim_key).alias("key")).distinct().withColumn("matched", F.lit(True))
    joined = per_key.join(dim_keys, "key", "left")
    return joined.agg(
        F.count(F.col("key")).alias("codes"),
        F.count_if(F.col("key").isNotNull() & F.col("matched").isNull()).alias("unmatched_codes"),
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).cast("long").alias("rows_kept"),
    ).select(
        "codes",
        "unmatched_codes",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        "rows_kept",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("rows_kept")).alias("rows_lost"),
        F.try_divide(F.col("rows") - F.col("rows_kept"), F.col("rows").cast("double")).alias("lost_share"),
    )


def sort_limit(df: DataFrame, order: Sequence[Column], n: int, position_col: str | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (which should end in a unique key),
    optionally numbered 1..n. Spark plans this as a per-partition top-n
    followed by a merge of at most ``n`` rows per partition."""
    top = df.orderBy(*order).limit(n)
    if position_col is None:
        return top
    # ``top`` has at most n rows, so numbering them in one partition is bounded.
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_frequent(df: DataFrame, col: str, k: int = 10, count_name: str = "count") -> DataFrame:
    """The ``k`` most frequent non-null values of ``col``; ties go to the
    smaller value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.col(count_name).desc(), F.col(col).asc()).limit(k)
