"""Continuous ingestion of the accident feed into an append-only table
partitioned by accident month, exactly once.

The feed is a folder of files read as a stream with the declared schema.
Exact re-deliveries (same key and arrival time) are dropped by comparing each
micro-batch with what is already written, so files may arrive in any order and
however late. The keys written so far are also kept beside the table, by month of
arrival: a micro-batch reads those of its own months, however much is stored. Each micro-batch has a folder of its own, which a replay after a
stop overwrites: a restart from the same checkpoint neither loses nor repeats a
row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spruce.sources.accidents import DELIVERED_SCHEMA, typed_accidents

MONTH_PARTITION, BATCH_PARTITION, ARRIVAL_PARTITION = "accident_month", "batch", "arrival_month"
KEYS = ["accident_index", "received_at"]


def feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The delivered rows of ``source`` as a typed stream. ``source`` is the
    feed folder, or one file, which is then read through its folder with a
    file-name filter (a stream source watches folders)."""
    reader = spark.readStream.format(fmt).schema(DELIVERED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if source.endswith(f".{fmt}") and not _is_dir(spark, source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return typed_accidents(reader.load(source))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def append_new(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write the rows of ``batch`` that no earlier micro-batch has written, and
    then their keys to ``<target>-keys``."""
    spark, keys = batch.sparkSession, f"{target}-keys"
    arrival = F.trunc("received_at", "month")
    rows = batch.dropDuplicates(KEYS).withColumn(MONTH_PARTITION, F.month("date"))
    if batch_id > 0 and _is_dir(spark, keys):
        months = [m for (m,) in batch.select(arrival).distinct().collect() if m]  # one for each month of arrival
        known = spark.read.schema(batch.select(*KEYS).schema.add(ARRIVAL_PARTITION, "date").add(BATCH_PARTITION, "long")).parquet(keys)
        known = known.filter((F.col(BATCH_PARTITION) < batch_id) & F.col(ARRIVAL_PARTITION).isin(months))
        rows = rows.join(known.select(*KEYS), KEYS, "left_anti")
    written = f"{target}/{BATCH_PARTITION}={batch_id}"
    rows.write.mode("overwrite").partitionBy(MONTH_PARTITION).parquet(written)
    new = spark.read.schema(batch.select(*KEYS).schema).parquet(written).withColumn(ARRIVAL_PARTITION, arrival)
    new.hint("rebalance", ARRIVAL_PARTITION).write.mode("overwrite").partitionBy(ARRIVAL_PARTITION).parquet(f"{keys}/{BATCH_PARTITION}={batch_id}")


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the ingestion stream."""
    writer = (
        feed_stream(spark, source, files_per_trigger)
        .writeStream.foreachBatch(lambda batch, batch_id: append_new(batch, batch_id, target))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table as a batch frame, in the feed's column order."""
    from spruce.sources.accidents import ACCIDENT_COLUMNS

    return spark.read.parquet(target).select(*ACCIDENT_COLUMNS)
