"""The feed as CSV files, the history of its records, and codes that never change."""

import csv
import os
import random
from datetime import datetime, timedelta

import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from spruce.jobs import features, raw
from spruce.operators.codebook import extend_codebook, first_seen, read_codebook
from spruce.operators.dedup import latest_per_key
from spruce.operators.history import version_history
from spruce.sources.accidents import ACCIDENT_COLUMNS, DELIVERED_SCHEMA, read_accident_csv, read_delivered, table_path, typed_accidents, write_accident_csv
from spruce.sources.batches import add_batch, read_batches


@pytest.fixture()
def hard_rows(spark, tiny_dir):
    """Delivered rows whose texts are replaced by made-up ones that CSV must quote."""
    rng = random.Random(4)
    parts = [" ", '"', "\\", "\n", "\r\n", "\r", ",", "#", "ô", "\x00", "-1", "None", "x"]
    rows = []
    for row in read_delivered(spark, table_path(tiny_dir, "accidents")).limit(300).collect():
        made = {c: rng.choice([None, "", "".join(rng.choices(parts, k=rng.randint(1, 6)))]) for c in ("police_force", "road_type", "time", "trunk_road_flag")}
        rows.append(tuple((row.asDict() | made | {"date": rng.choice(["31/02/2011", "", None, "01/12/2011"])}).values()))
    return spark.createDataFrame(rows, DELIVERED_SCHEMA)


@pytest.mark.parametrize(("files", "zone"), [(1, "UTC"), (5, "America/New_York")])
def test_csv_gives_every_row_back(spark, hard_rows, scratch_dir, files, zone):
    path = os.path.join(scratch_dir, "delivery")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        write_accident_csv(hard_rows.repartition(files), path)
        read = read_accident_csv(spark, path)
        expected = typed_accidents(hard_rows)
        assert read.dtypes == expected.dtypes and read.count() == 300
        assert read.exceptAll(expected).isEmpty() and expected.exceptAll(read).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    part = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv"))
    with open(part, newline="", encoding="utf-8") as lines:
        head, *rows = csv.reader((line.replace("\0", "") for line in lines))
    assert head == ACCIDENT_COLUMNS and all(len(r) == len(head) for r in rows)


def test_csv_with_a_wrong_value_or_column_is_an_error(spark, scratch_dir):
    for name, head, number in (("value", ACCIDENT_COLUMNS, "many"), ("column", ACCIDENT_COLUMNS[::-1], "1")):
        path = os.path.join(scratch_dir, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as file:
            file.write(",".join(head) + "\n" + ",".join(number if c == "accident_year" else "" for c in head) + "\n")
        with pytest.raises(Exception, match="MALFORMED|CSV header"):
            read_accident_csv(spark, path).collect()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_version_history_matches_sql(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(raw.accident_version_history(spark, tables_dir), tables_dir, raw.ACCIDENT_VERSION_HISTORY_SQL)


def test_versions_at_any_time_are_the_latest_deliveries(spark):
    """One key holds most deliveries; values return, and some are null."""
    rng, start = random.Random(1), datetime(2011, 1, 1)
    times = [start + timedelta(minutes=20 * i) for i in range(300)]
    rows = [(rng.choice("aaaab"), t, rng.choice([None, 1, 2]), rng.choice(["x", "X", None])) for t in times]
    df = spark.createDataFrame(rows + rows[::7], "key string, time timestamp, n int, before string")
    history = version_history(df, "key", "time").cache()
    for t in (times[0], times[50], times[51], times[299]):
        valid = history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select("key", "n", "before")
        assert sorted(map(str, valid.collect())) == sorted(map(str, latest_per_key(df.filter(F.col("time") <= t), "key", "time").select("key", "n", "before").collect()))
    for a in history.filter("key = 'b'").collect():
        assert (a.changed_columns is None) == (a.version == 1) and a.changed_columns in (None, "n", "before", "n,before")


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_extended_lookup_matches_sql(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    assert_matches(features.extend_lookup_table(spark, tables_dir), tables_dir, features.EXTEND_LOOKUP_TABLE_SQL)


def test_codes_stay_however_batches_are_loaded(spark, scratch_dir):
    rng = random.Random(9)
    rows = [(f"2011-{m:02}", rng.choice(["b", "B", "é", "-1", None, f"v{rng.randrange(40)}"]), rng.choice([None, 5, 30, 200])) for m in range(1, 7) for _ in range(30)]
    df = spark.createDataFrame(rows, "month string, place string, speed int")

    def load(name, *groups):
        path = os.path.join(scratch_dir, name)
        for months in groups:
            extend_codebook(first_seen(df.filter(F.col("month").isin(*months)), ["place", "speed"], F.col("month"), {"place": "-1"}), path)
        return sorted(map(tuple, read_codebook(spark, path).collect()))

    months = [f"2011-{m:02}" for m in range(1, 7)]
    one_by_one = load("single", *([m] for m in months))
    assert one_by_one == load("grouped", months[:4], months[4:]) == load("again", months[:3], months[:3], months[1:], months)
    assert load("early", months[:3]) == [r for r in one_by_one if r[3] <= months[2]]
    for column, values in (("place", {r[1] for r in rows} - {None, "-1"}), ("speed", {str(r[2]) for r in rows if r[2]})):
        assert sorted(r[2] for r in one_by_one if r[0] == column) == list(range(len(values)))
    assert {r[1]: r[2] for r in one_by_one if r[0] == "speed"} == {"5": 0, "30": 1, "200": 2}


def test_a_batch_counts_once_and_only_when_complete(spark, scratch_dir):
    rows = spark.range(3)
    assert add_batch(rows, scratch_dir, "first") and not add_batch(spark.range(9), scratch_dir, "first")
    os.makedirs(os.path.join(scratch_dir, "second.stopped"))  # what a stopped writer leaves
    assert read_batches(spark, scratch_dir, rows.schema).count() == 3
    assert add_batch(rows, scratch_dir, "second") and read_batches(spark, scratch_dir, rows.schema).count() == 6
