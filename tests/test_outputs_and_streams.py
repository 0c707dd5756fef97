"""Writers, the restartable run and the streams: round trips, second runs
that change nothing, and resuming after a stop."""

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from spruce.jobs import streams
from spruce.streaming import ingest, monthly


def _split_feed(spark, tiny_dir, folder, parts=3):
    feed = spark.read.parquet(os.path.join(tiny_dir, "accidents.parquet"))
    ordered = feed.orderBy("received_at").collect()
    size = len(ordered) // parts + 1
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, feed.schema).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return feed


def test_ingest_resumes_without_loss_or_repeats(spark, tiny_dir, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    feed = _split_feed(spark, tiny_dir, feed_dir)
    source = os.path.join(feed_dir, "*")
    target, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    first = ingest.start_ingest(spark, source, target, ckpt, files_per_trigger=1, available_now=False)
    # stop after the first micro-batch, then resume from the checkpoint
    deadline = time.time() + 60
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    ingest.start_ingest(spark, source, target, ckpt, files_per_trigger=1).awaitTermination()
    got = ingest.read_ingested(spark, target)
    assert got.count() == feed.select("accident_index", "received_at").distinct().count()
    assert got.groupBy("accident_index", "received_at").count().where(F.col("count") > 1).count() == 0


def test_monthly_counts_match_latest_rows(spark, tiny_dir, scratch_dir):
    from oracle import assert_matches

    assert_matches(streams.streaming_monthly_counts(spark, tiny_dir, scratch_dir), tiny_dir, streams.STREAMING_MONTHLY_COUNTS_SQL)


def test_monthly_counts_resume_and_replay(spark, tiny_dir, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    _split_feed(spark, tiny_dir, feed_dir)
    work = os.path.join(scratch_dir, "monthly")
    source = os.path.join(feed_dir, "*")
    first = monthly.start_monthly_counts(spark, source, work, files_per_trigger=1, available_now=False)
    deadline = time.time() + 60
    while not first.recentProgress and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    monthly.start_monthly_counts(spark, source, work, files_per_trigger=1).awaitTermination()
    from oracle import assert_matches

    assert_matches(monthly.current_counts(spark, work), tiny_dir, streams.STREAMING_MONTHLY_COUNTS_SQL)
    # re-delivered rows (no later arrival) change nothing, and replaying the
    # same batch id rewrites its folders without counting twice
    batch = spark.read.parquet(os.path.join(tiny_dir, "accidents.parquet")).limit(50)
    keyed = batch.select("accident_index", F.unix_micros("received_at").alias("arrival"), F.lit(1).alias("month"))
    before = sorted(monthly.current_counts(spark, work).collect())
    monthly.merge_batch(keyed, 10_000, os.path.join(work, "state"), os.path.join(work, "log"))
    assert sorted(monthly.current_counts(spark, work).collect()) == before
    later = keyed.withColumn("arrival", F.col("arrival") + 1)
    monthly.merge_batch(later, 10_001, os.path.join(work, "state"), os.path.join(work, "log"))
    once = sorted(monthly.current_counts(spark, work).collect())
    monthly.merge_batch(later, 10_001, os.path.join(work, "state"), os.path.join(work, "log"))
    assert sorted(monthly.current_counts(spark, work).collect()) == once
    moved = {r["month"]: r["accidents"] for r in once}
    assert sum(moved.values()) == sum(r["accidents"] for r in before)
