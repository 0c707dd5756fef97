"""Reversible categorical encoding and the long lookup table.

Vocabularies are fitted in one pass for all columns (an unpivot to
``(column, value)`` followed by one distinct aggregate); applying them is a
projection (indicators) or a broadcast join against the small vocabulary
(codes). Every encoding returns its lookup rows ``(column_name, Value,
Encoding)`` so it can be reversed later.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spruce.functions.dates import week_number
from spruce.operators.small import LITERAL_MAP_MAX, bounded_collect, checked_broadcast, local_table

LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), True),
        T.StructField("Value", T.StringType(), True),
        T.StructField("Encoding", T.IntegerType(), True),
    ]
)

# Distinct values a single column's vocabulary may have and still be collected.
VOCABULARY_MAX = 200_000


def _q(c: str) -> str:
    return f"`{c}`"


def _numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Sorted distinct non-null values of each column, in one pass.

    Text sorts by Unicode code point (Spark compares UTF-8 bytes, which is
    the same order); numeric columns sort numerically.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("c"), F.col(_q(c)).cast("string").alias("v")) for c in columns])
    )
    distinct = df.select(pairs.alias("p")).select("p.c", "p.v").where(F.col("v").isNotNull()).distinct()
    rows = bounded_collect(distinct, VOCABULARY_MAX * max(len(columns), 1))
    if rows is None:
        raise ValueError("vocabulary too large to collect; use label_encode_distributed")
    out: dict[str, list] = {c: [] for c in columns}
    for c, v in rows:
        out[c].append(v)
    for c in columns:
        if _numeric(df, c):
            typed = df.schema[c].dataType
            conv = float if isinstance(typed, (T.DoubleType, T.FloatType, T.DecimalType)) else int
            out[c] = sorted((conv(float(v)) if conv is int else conv(v)) for v in out[c])
        else:
            out[c] = sorted(out[c], key=lambda s: s.encode("utf-8"))
    return out


def lookup_frame(spark: SparkSession, rows: Iterable[tuple[str, str, int]]) -> DataFrame:
    return local_table(spark, [(c, str(v), int(e)) for c, v, e in rows], schema=LOOKUP_SCHEMA)


def _text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def one_hot_columns(col: str, levels: Sequence, drop: str | None = None, drop_first: bool = False) -> list[tuple[str, Column]]:
    """``(name, expression)`` pairs of 0/1 indicators ``<col>_<level>``.

    A null gives all zeros. ``drop`` removes a named baseline level, which
    must be one of the levels; ``drop_first`` removes the first level.
    """
    levels = list(levels)
    if drop is not None:
        if drop not in levels:
            raise ValueError(f"baseline {drop!r} is not a level of {col}")
        levels = [v for v in levels if v != drop]
    elif drop_first:
        levels = levels[1:]
    return [
        (f"{col}_{_text(v)}", F.coalesce(F.col(_q(col)) == F.lit(v), F.lit(False)).cast("int"))
        for v in levels
    ]


def one_hot_encode(df: DataFrame, col: str, levels: Sequence | None = None, drop: str | None = None, drop_first: bool = False) -> DataFrame:
    """Replace ``col`` with its indicators, appended at the right."""
    if levels is None:
        levels = fit_vocabularies(df, [col])[col]
    ind = one_hot_columns(col, levels, drop, drop_first)
    return df.select(*[F.col(_q(c)) for c in df.columns if c != col], *[e.alias(n) for n, e in ind])


def label_encode_mapping(df: DataFrame, col: str, mapping: dict, out: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Encode by a given mapping (exact match); unmapped values and null give
    null. Returns the frame and one lookup row per mapping entry."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    name = out or col
    encoded = df.select(
        *[F.try_element_at(m, F.col(_q(col))).cast("int").alias(name) if c == col else F.col(_q(c)) for c in df.columns]
    )
    lookup = lookup_frame(df.sparkSession, [(name, k, v) for k, v in mapping.items()])
    return encoded, lookup


def label_encode_fitted(df: DataFrame, col: str, levels: Sequence | None = None) -> tuple[DataFrame, DataFrame]:
    """Codes 0..k-1 in sorted order of the distinct non-null values; null
    stays null. Returns the frame and the lookup rows."""
    if levels is None:
        levels = fit_vocabularies(df, [col])[col]
    spark = df.sparkSession
    lookup = lookup_frame(spark, [(col, _text(v), i) for i, v in enumerate(levels)])
    return apply_levels(df, col, levels), lookup


def apply_levels(df: DataFrame, col: str, levels: Sequence) -> DataFrame:
    """Replace ``col`` by the position of its value in the sorted ``levels``
    (a value outside them becomes null). Few levels: a literal map lookup;
    more: a broadcast hash join against the vocabulary, whose size was
    bounded when it was collected."""
    if len(levels) <= LITERAL_MAP_MAX:
        m = F.create_map(*[x for i, v in enumerate(levels) for x in (F.lit(v), F.lit(i))])
        code = F.try_element_at(m, F.col(_q(col))) if levels else F.lit(None)
        return df.select(*[code.cast("int").alias(col) if c == col else F.col(_q(c)) for c in df.columns])
    vocab = local_table(
        df.sparkSession,
        [(v, i) for i, v in enumerate(levels)],
        T.StructType([T.StructField("__val", df.schema[col].dataType), T.StructField("__code", T.IntegerType())]),
    )
    joined = df.join(F.broadcast(vocab), F.col(_q(col)) == F.col("__val"), "left")
    return joined.select(*[F.col("__code").alias(col) if c == col else F.col(_q(c)) for c in df.columns])


def apply_codes(df: DataFrame, col: str, lookup: DataFrame) -> DataFrame:
    """Replace ``col`` by the Encoding of its value in the lookup rows for
    ``col`` (broadcast when small); a value without an entry becomes null."""
    as_text = F.col(_q(col)).cast("string")
    if _numeric(df, col):
        as_text = F.when(F.col(_q(col)).isNotNull(), F.regexp_replace(as_text, r"\.0$", ""))
    vocab = checked_broadcast(
        lookup.where(F.col("column_name") == F.lit(col)).select(F.col("Value").alias("__val"), F.col("Encoding").alias("__code"))
    )
    joined = df.withColumn("__key", as_text).join(vocab, F.col("__key") == F.col("__val"), "left")
    return joined.select(*[F.col("__code").alias(col) if c == col else F.col(_q(c)) for c in df.columns])


def label_encode_distributed(df: DataFrame, col: str, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Codes for vocabularies too large to collect, computed without any
    single-task step: the distinct values are range-partitioned and sorted
    within partitions; each value's code is its partition's offset (the
    running total of the smaller partitions' sizes, a table with one row per
    partition) plus its position inside the partition. The numbered
    vocabulary is written once, so both uses see the same numbering, and
    joins back by shuffle."""
    from spruce.session import materialize

    vals = df.select(F.col(_q(col)).alias("__val")).where(F.col("__val").isNotNull()).distinct()
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = vals.repartitionByRange(n, "__val").sortWithinPartitions("__val")
    numbered = materialize(
        ranged.select("__val", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__id")),
        "vocabulary",
    )
    sizes = sorted((r["__pid"], r["n"]) for r in numbered.groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, acc = {}, 0
    for pid, size in sizes:
        offsets[pid] = acc
        acc += size
    offset = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    position = F.col("__id") - F.shiftleft(F.col("__pid").cast("long"), 33)
    code = (F.element_at(offset, F.col("__pid")) + position).cast("int") if offset is not None else F.lit(None).cast("int")
    lookup = numbered.select(F.lit(col).alias("column_name"), F.col("__val").cast("string").alias("Value"), code.alias("Encoding"))
    vocab = numbered.select(F.col("__val"), code.alias("__code"))
    joined = df.join(vocab, F.col(_q(col)) == F.col("__val"), "left")
    return joined.select(*[F.col("__code").alias(col) if c == col else F.col(_q(c)) for c in df.columns]), lookup


def label_decode(df: DataFrame, col: str, lookup: DataFrame) -> DataFrame:
    """Restore labels from codes: the lookup ``Value`` for the code, the code
    written as decimal text when it has no entry, null for null."""
    vocab = checked_broadcast(
        lookup.where(F.col("column_name") == F.lit(col))
        .select(F.col("Encoding").cast("long").alias("__code"), F.col("Value").alias("__label"))
        .dropDuplicates(["__code"])
    )
    joined = df.join(vocab, F.col(_q(col)).cast("long") == F.col("__code"), "left")
    decoded = F.coalesce(F.col("__label"), F.col(_q(col)).cast("long").cast("string"))
    return joined.select(*[decoded.alias(col) if c == col else F.col(_q(c)) for c in df.columns])


def one_hot_decode_expr(columns: Sequence[str], prefix: str, baseline: str) -> Column:
    """The label of the first indicator equal to 1 among ``columns`` that
    start with exactly ``prefix`` (the label is the rest of the name); the
    ``baseline`` when none is 1."""
    picks = [F.when(F.col(_q(c)) == 1, F.lit(c[len(prefix):])) for c in columns if c.startswith(prefix)]
    return F.coalesce(*picks, F.lit(baseline))


def week_lookup(df: DataFrame, date_col: str, name: str = "Week number") -> DataFrame:
    """One lookup row per observed Sunday-first week: ``Value`` is the first
    and last date seen in that week, ``YYYY-MM-DD - YYYY-MM-DD``."""
    d = F.col(date_col)
    per_week = df.where(d.isNotNull()).groupBy(week_number(d).alias("Encoding")).agg(F.min(d).alias("a"), F.max(d).alias("b"))
    return per_week.select(
        F.lit(name).alias("column_name"),
        F.concat_ws(" - ", F.date_format("a", "yyyy-MM-dd"), F.date_format("b", "yyyy-MM-dd")).alias("Value"),
        F.col("Encoding").cast("int").alias("Encoding"),
    )
