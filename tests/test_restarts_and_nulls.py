"""Nulls in small tables, bin edges, text in CSV, interrupted writes, and files
that reach the feed out of order."""

import os

import pytest
from pyspark.sql import functions as F

from spruce.operators.binning import equal_width_bin, labelled
from spruce.operators.dedup import drop_duplicates, find_duplicates, latest_per_key, reduce_repeated
from spruce.operators.small import local_table
from spruce.operators.stats import histogram
from spruce.sources.accidents import typed_accidents
from spruce.streaming import ingest


@pytest.mark.parametrize("arrow", ["true", "false"])
@pytest.mark.parametrize("size", [3, 100])
def test_local_tables_keep_nulls(spark, arrow, size):
    before = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
    try:
        rows = [(None if i % 2 else i, None if i % 3 else i / 2) for i in range(size)]
        assert sorted(map(tuple, local_table(spark, rows, "a int, b double").collect()), key=str) == sorted(rows, key=str)
    finally:
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", before)


def test_labels_of_null_bins_are_null(spark):
    values = spark.createDataFrame([(None,), (0.0,), (4.0,), (3.0,), (1.5,)], "x double")
    found = values.select("x", labelled(equal_width_bin(F.col("x"), 0.0, 4.0), ["a", "b", "c", "d"])).collect()
    assert dict(map(tuple, found)) == {None: None, 0.0: "a", 4.0: "d", 3.0: "c", 1.5: "b"}


@pytest.mark.parametrize("max_repeated", [100, 2])
def test_only_repeated_keys_are_reduced(spark, max_repeated):
    rows = [(f"k{i}", i, None) for i in range(40)] + [("k3", 50, "later"), ("k4", 1, "earlier"), (None, 1, "a"), (None, 2, "b")]
    table = spark.createDataFrame(rows, "key string, time int, note string")
    seen = []

    def reduce(df):
        seen.append(df.count())
        return latest_per_key(df, "key", "time")

    found = reduce_repeated(table, ["key"], reduce, max_repeated).collect()
    assert sorted(found, key=str) == sorted(latest_per_key(table, "key", "time").collect(), key=str)
    assert seen == [6 if max_repeated == 100 else len(rows)]


def test_copies_with_nulls_are_listed_and_removed_alike(spark):
    rows = [(f"k{i:03}", None if i % 2 else i // 4, None if i % 3 == 0 else 0.5) for i in range(200)]
    table = spark.createDataFrame(rows, "key string, n int, x double")
    listed = find_duplicates(table, "key", [])
    assert listed.filter("not is_first").count() == 200 - drop_duplicates(table, "key", []).count() > 0


def test_histogram_puts_edges_in_the_bin_they_start(spark):
    values = [1.0] * 40 + [float(i) for i in range(1, 60)]
    found = histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x").collect()
    for r in found:
        last = r.bin == len(found) - 1
        assert r["count"] == sum(r.bin_start <= v < r.bin_end or (last and v == r.bin_end) for v in values)


def test_late_files_are_ingested_whole(spark, tiny_dir, scratch_dir):
    feed = spark.read.parquet(os.path.join(tiny_dir, "accidents.parquet"))
    source, target, checkpoint = (os.path.join(scratch_dir, n) for n in ("feed", "table", "checkpoint"))
    for late in (feed.filter("received_at > '2011-07-01'"), feed.filter("received_at <= '2011-07-01'"), feed.limit(50)):
        late.coalesce(1).write.mode("append").parquet(source)
        ingest.start_ingest(spark, source, target, checkpoint).awaitTermination()
    assert ingest.read_ingested(spark, target).count() == feed.dropDuplicates(["accident_index", "received_at"]).count()


def test_a_batch_reads_only_keys_of_its_months(spark, tiny_dir, scratch_dir):
    target = os.path.join(scratch_dir, "table")
    feed = typed_accidents(spark.read.parquet(os.path.join(tiny_dir, "accidents.parquet"))).filter("received_at is not null")
    june, july = feed.filter("month(received_at) = 6"), feed.filter("month(received_at) = 7")
    ingest.append_new(june, 0, target)
    months = sorted({n for _, names, _ in os.walk(f"{target}-keys") for n in names if n.startswith("arrival_month=")})
    for month in months:  # unreadable files show that they are not read
        folder = f"{target}-keys/batch=0/{month}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                with open(os.path.join(folder, name), "wb") as f:
                    f.write(b"not a table, written by the test")
    assert months and july.count()
    ingest.append_new(july, 1, target)
    assert ingest.read_ingested(spark, target).count() == june.union(july).dropDuplicates(["accident_index", "received_at"]).count()
