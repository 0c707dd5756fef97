"""Hotspots, severity risk, accuracy of the fills and area profiles, against
brute force or what is known of the rows."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spruce.jobs import safety
from spruce.operators.hotspots import grid_hotspots
from spruce.plans import accuracy, risk
from spruce.plans.clean import MISSING


def test_hotspots_match_brute_force(spark):
    rng = random.Random(1)
    points = [(rng.gauss(0, 3000), rng.choice([rng.gauss(0, 900), -0.5])) for _ in range(500)] + [(250.0, 250.0)] * 300
    odd = [(None, 1.0), (1.0, None), (math.nan, 1.0), (1.0, math.inf)]
    cells = Counter((x // 1000, y // 1000) for x, y in points)
    n, mean = len(cells), sum(cells.values()) / len(cells)
    deviation = math.sqrt(sum((c - mean) ** 2 for c in cells.values()) / n)
    found = grid_hotspots(spark.createDataFrame(points + odd, "x double, y double"), "x", "y", 1000).collect()
    assert {(r.cell_east, r.cell_north): r.points for r in found} == cells
    for r in found:
        around = [cells[c] for c in ((r.cell_east + i, r.cell_north + j) for i in (-1, 0, 1) for j in (-1, 0, 1)) if c in cells]
        k = len(around)
        z = (sum(around) - mean * k) / (deviation * math.sqrt((n * k - k * k) / (n - 1)))
        assert r.nearby == sum(around) and r.z_score == pytest.approx(z) and r.is_hotspot == (z >= 2.58)
    assert any(r.is_hotspot for r in found)


@pytest.mark.parametrize("points", [[], [(1.0, 1.0)], [(1.0, 1.0), (5000.0, 1.0)]])
def test_few_cells_have_no_score(spark, points):
    found = grid_hotspots(spark.createDataFrame(points, "x double, y double"), "x", "y", 1000).collect()
    assert len(found) == len(points) and all(r.z_score is None and not r.is_hotspot for r in found)


def test_hotspots_hold_every_accident_with_a_position(spark, tiny_dir):
    accidents = safety.single_accidents(spark, tiny_dir)
    placed = accidents.dropna(subset=["location_easting_osgr", "location_northing_osgr"]).count()
    assert safety.accident_hotspots(spark, tiny_dir).agg(F.sum("accidents")).first()[0] == placed


def test_single_accidents_are_those_kept_as_delivered(spark, tiny_dir):
    from spruce.jobs.cleaning import drop_duplicate_accidents
    from spruce.jobs.common import current_accidents

    found = safety.single_accidents(spark, tiny_dir)
    kept = {r.accident_index for r in drop_duplicate_accidents(spark, tiny_dir).collect()}
    assert {r.accident_index for r in found.select("accident_index").collect()} == kept
    assert found.exceptAll(current_accidents(spark, tiny_dir)).isEmpty()


@pytest.fixture(scope="module")
def accidents(spark):
    """Made-up accidents whose severity depends on speed limit and light alone."""
    labels = {c: F.lit("any") for c in risk.LABELS}
    labels |= {"speed_limit": F.element_at(F.array(*map(F.lit, (20, 30, 60))), (F.col("id") % 3 + 1).cast("int"))}
    labels |= {"light_conditions": F.when(F.col("id") % 5 < 2, "Darkness - lights lit").when(F.col("id") % 5 < 4, "Daylight")}
    chance = 0.05 + F.when(F.col("speed_limit") == 60, 0.3).otherwise(0) + F.when(F.col("light_conditions") == "Daylight", 0).otherwise(0.1)
    rows = spark.range(60_000).withColumns(labels)
    return rows.select(
        F.col("id").cast("string").alias("accident_index"),
        F.date_add(F.lit(dt.date(2011, 1, 1)), (F.xxhash64("id") % 180 + 180).cast("int")).alias("date"),
        F.lit("9:30").alias("time"),
        F.lit(2).alias("number_of_vehicles"),
        F.lit(1).alias("number_of_casualties"),
        *labels,
        chance.alias("chance"),
        F.when(F.rand(7) < chance, F.element_at(F.array(F.lit("Serious"), F.lit("Fatal")), (F.col("id") % 2 + 1).cast("int"))).otherwise("Slight").alias("accident_severity"),
    ).cache()


def test_risk_is_close_to_the_true_chance(spark, accidents):
    split = dt.date(2011, 10, 1)
    found = risk.severity_risk(accidents, split)
    later = accidents.filter(F.col("date") >= split)
    compared = found.join(later.select("accident_index", "chance"), "accident_index")
    assert found.count() == compared.count() == later.count()
    error, mean, actual = compared.agg(F.max(F.abs(F.col("probability") - F.col("chance"))), F.avg("probability"), F.avg("actual")).first()
    assert error < 0.05 and abs(mean - actual) < 0.02


def test_risk_with_unseen_labels_and_nothing_to_learn_from(spark, accidents):
    split = dt.date(2011, 10, 1)
    later = F.col("date") >= split
    new = accidents.filter(~later | (F.col("accident_index").cast("int") < 3000))
    new = new.withColumns({c: F.when(later, F.lit(None).cast("string") if i % 2 else F.lit("never seen")).otherwise(F.col(c)) for i, c in enumerate(["road_type", "weather_conditions", "time"])})
    assert risk.severity_risk(new, split).filter("probability is null or probability not between 0 and 1").isEmpty()
    assert {r.probability for r in risk.severity_risk(new.filter(later), split).collect()} == {0.5}
    assert risk.severity_risk(new.withColumn("accident_severity", F.lit("Unknown")), split).isEmpty()


def test_accuracy_of_a_group_mode_by_hand(spark):
    rows = [("10", "A", "x"), ("20", "A", "y"), ("30", "B", "z"), ("40", "C", "z"), ("50", None, "x"), ("60", "A", None)]
    rows += [("1", "A", "x"), ("2", "A", "x"), ("3", "B", "y"), ("4", "B", "y"), ("5", "B", "y"), ("6", "B", None)]
    before = spark.createDataFrame(rows, "accident_index string, first_road_class string, road_type string")
    (found,) = accuracy._test(before, "road_type", F.col("accident_index").endswith("0")).collect()
    # Hidden x, y, z, z, x. Left are 2 x and 3 y, so A gives x and B gives y; C and null give nothing.
    assert tuple(found) == ("road_type", 5, 1, 0.2, 0.2)
    (none,) = accuracy._test(before, "road_type", F.lit(False)).collect()
    assert tuple(none) == ("road_type", 0, 0, None, None)


@pytest.mark.parametrize("step", accuracy.TESTED_STEPS)
def test_steps_never_see_what_is_hidden(spark, tiny_dir, step):
    """A label that only hidden rows hold is never filled in."""
    from spruce.jobs.common import current_accidents

    hidden = F.col("accident_index").endswith("0")
    before = current_accidents(spark, tiny_dir).withColumn(step, F.when(hidden, "only here").otherwise(F.coalesce(F.col(step), F.lit(MISSING))))
    (found,) = accuracy._test(before, step, hidden).collect()
    assert found.hidden > 0 and found.correct == 0 and found.baseline_accuracy == 0


def test_accuracy_has_a_row_for_each_step(spark, tiny_dir):
    found = {r.column_name: r for r in safety.imputation_accuracy(spark, tiny_dir).collect()}
    assert set(found) == set(accuracy.TESTED_STEPS)
    assert all(r.accuracy == r.correct / r.hidden for r in found.values())


def test_areas_without_accidents_or_people_have_a_row(spark):
    england = spark.createDataFrame([("E1", "Upford", 3), ("E2", "Upford", 1), ("E3", "Fenton", 2)], "lsoacode string, ladname string, edust_rank int")
    wales = spark.createDataFrame([("W1", "Môn", 1)], "local_area_2011_lsoa string, local_authority string, education int")
    mood = spark.createDataFrame([("E1", 2000, None), ("E2", 0, 0.5), ("X9", 10, 1.0)], "lower_super_output_area string, population_2010 int, mood_anxiety_indicator double")
    rows = [("E1", "Fatal", 2), ("E1", "Slight", None), ("E1", "fatal", 1), ("E2", "Serious", None), ("W1", "Slight", 4), ("e1", "Fatal", 1), ("-1", "Fatal", 1), (None, "Fatal", 1)]
    accidents = spark.createDataFrame(rows, "lsoa_of_accident_location string, accident_severity string, number_of_casualties int")
    found = {r.lsoacode: tuple(r)[4:] for r in safety.profile_areas(accidents, england, wales, mood).collect()}
    assert found == {"E1": (2000, None, 3, 1, 0, 3, 1.5), "E2": (0, 0.5, 1, 0, 1, 0, None), "E3": (None, None, 0, 0, 0, 0, None), "W1": (None, None, 1, 0, 0, 4, None)}
