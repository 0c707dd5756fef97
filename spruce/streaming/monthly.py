"""The accidents-per-month dashboard count, maintained while records stream in.

Each accident is counted in the month of its latest delivered row, so a late
correction that moves an accident changes two months. Every micro-batch is
merged by Spark jobs (``foreachBatch``):

1. the batch is reduced to its latest delivery per accident;
2. the previous latest delivery of those accidents is looked up in the state
   table (one row per change, partitioned by batch id; only earlier batches
   are read, so a replayed batch sees the same state);
3. accidents whose latest delivery changed emit ``+1`` for their new month
   and ``-1`` for the month they left;
4. the changes and the new state rows are written under ``batch=<id>`` with
   overwrite, so replaying a batch after a failure rewrites the same folders.

The streaming checkpoint records which batches are done; together with the
idempotent batch folders this makes the change log exactly once. Current
counts are the change log summed per month, so late and corrected rows
update earlier months and no record is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spruce.streaming.ingest import feed_stream

CHANGE_SCHEMA = "month int, delta int"


def _latest(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("arrival", "month")).alias("r")
    return df.groupBy("accident_index").agg(best).select("accident_index", "r.arrival", "r.month")


def _previous(spark: SparkSession, state_path: str, keys: DataFrame, batch_id: int) -> DataFrame | None:
    if not _has_batches(spark, state_path):
        return None
    earlier = spark.read.parquet(state_path).where(F.col("batch") < F.lit(batch_id)).drop("batch")
    return _latest(earlier.join(keys, "accident_index", "left_semi"))


def _has_batches(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and len(fs.listStatus(p)) > 0


def merge_batch(batch: DataFrame, batch_id: int, state_path: str, log_path: str) -> None:
    """Merge one micro-batch of ``(accident_index, arrival, month)`` rows."""
    spark = batch.sparkSession
    latest = _latest(batch)
    prev = _previous(spark, state_path, latest.select("accident_index"), batch_id)
    if prev is None:
        joined = latest.select("*", F.lit(None).cast("long").alias("old_arrival"), F.lit(None).cast("int").alias("old_month"))
    else:
        old = prev.select("accident_index", F.col("arrival").alias("old_arrival"), F.col("month").alias("old_month"))
        joined = latest.join(old, "accident_index", "left")
    changed = joined.where(F.col("old_arrival").isNull() | (F.col("arrival") > F.col("old_arrival")))
    deltas = F.explode(
        F.array(
            F.struct(F.col("month").alias("month"), F.lit(1).alias("delta")),
            F.struct(F.col("old_month").alias("month"), F.lit(-1).alias("delta")),
        )
    )
    changes = changed.select(deltas.alias("c")).select("c.month", "c.delta").where(F.col("month").isNotNull())
    changes = changes.groupBy("month").agg(F.sum("delta").cast("int").alias("delta"))
    changed.select("accident_index", "arrival", "month").write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")
    changes.write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")


def start_monthly_counts(
    spark: SparkSession,
    source: str,
    work_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``work_dir``) the monthly count stream."""
    stream = feed_stream(spark, source, files_per_trigger).select(
        "accident_index", F.unix_micros("received_at").alias("arrival"), F.month("date").cast("int").alias("month")
    )
    state_path, log_path = f"{work_dir}/state", f"{work_dir}/log"
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, state_path, log_path)).option(
        "checkpointLocation", f"{work_dir}/checkpoint"
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Accidents per month now: the change log summed per month."""
    log_path = f"{work_dir}/log"
    if not _has_batches(spark, log_path):
        return spark.createDataFrame([], "month int, accidents bigint")
    log = spark.read.parquet(log_path)
    counts = log.groupBy("month").agg(F.sum("delta").cast("long").alias("accidents"))
    return counts.where(F.col("accidents") > 0).select(F.col("month").cast("int"), "accidents")

