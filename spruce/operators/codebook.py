"""Label codes that never change: a stored lookup table that grows by batches.

A value keeps the code it got when it was first seen. New values of a batch get
the next free codes of their column, in sorted order, so codes stay dense and
the table is the same however the batches are grouped into loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spruce.operators.encode import LOOKUP_SCHEMA
from spruce.session import materialize
from spruce.sources.batches import add_batch, batch_folders, read_batches

CODEBOOK_SCHEMA = T.StructType([*LOOKUP_SCHEMA]).add("first_batch", T.StringType())


def first_seen(df: DataFrame, columns: Sequence[str], batch: Column, unknown: Mapping[str, str]) -> DataFrame:
    """``(column_name, Value, number, first_batch)``: every distinct value of each of
    ``columns`` and the least ``batch`` of a row that holds it. Null is no value,
    nor is a column's ``unknown`` text. ``number`` orders numeric columns."""

    def entry(c: str) -> Column:
        text, known = F.col(c).cast("string"), F.col(c).isNotNull()
        if c in unknown:
            known &= text != unknown[c]
        number = F.col(c).cast("double") if isinstance(df.schema[c].dataType, T.NumericType) else F.lit(None).cast("double")
        return F.when(known, F.struct(F.lit(c).alias("column_name"), text.alias("Value"), number.alias("number")))

    pairs = df.select(batch.alias("batch"), F.explode(F.array_compact(F.array(*map(entry, columns)))).alias("p"))
    return pairs.groupBy("p.column_name", "p.Value", "p.number").agg(F.min("batch").alias("first_batch"))


def _positions(values: DataFrame) -> DataFrame:
    """``values`` with their ``position`` from 0 within each column, by first batch and
    then by value. Ranges of the sorted values are numbered side by side; only
    the number of each column's values in each range is gathered."""
    order = ["column_name", "first_batch", "number", "Value"]
    ranges = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = values.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    placed = materialize(placed.withColumns({"range": F.spark_partition_id(), "place": F.monotonically_increasing_id()}), "new_values")
    sizes = placed.groupBy("column_name", "range").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first")).collect()
    before: dict[str, int] = {}
    offsets = []
    for row in sorted(sizes, key=lambda r: r["range"]):
        offsets.append((row["column_name"], row["range"], before.get(row["column_name"], 0) - row["first"]))
        before[row["column_name"]] = before.get(row["column_name"], 0) + row["n"]
    offsets = values.sparkSession.createDataFrame(offsets, "column_name string, range int, offset long")
    joined = placed.join(F.broadcast(offsets), ["column_name", "range"])
    return joined.withColumn("position", F.col("place") + F.col("offset"))


def extend_codebook(values: DataFrame, path: str) -> int:
    """Give codes to the ``values`` (as ``first_seen`` lists them) that the codebook
    in ``path`` does not hold yet. Returns how many; adding the same values again
    adds none, and codes given before stay as they are."""
    spark = values.sparkSession
    stored = read_batches(spark, path, CODEBOOK_SCHEMA)
    new = _positions(values.join(stored, ["column_name", "Value"], "left_anti"))
    free = stored.groupBy("column_name").agg((F.max("Encoding") + 1).alias("free"))
    code = (F.coalesce("free", F.lit(0)) + F.col("position")).cast("int").alias("Encoding")
    rows = materialize(new.join(F.broadcast(free), "column_name", "left").select("column_name", "Value", code, "first_batch"), "codes")
    count = rows.count()
    if count:
        add_batch(rows, path, f"load-{len(batch_folders(spark, path)):06d}")
    return count


def read_codebook(spark: SparkSession, path: str) -> DataFrame:
    """Every code given so far: ``(column_name, Value, Encoding, first_batch)``."""
    return read_batches(spark, path, CODEBOOK_SCHEMA)
