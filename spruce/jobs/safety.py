"""Where, and under which circumstances, accidents are many or severe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.jobs.common import raw_accidents, table
from spruce.operators.hotspots import grid_hotspots
from spruce.plans import accuracy, clean, risk
from spruce.session import materialize


def single_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records as delivered, without copies under new keys. Copies are told
    by the filled values, as in the clean table."""
    current = materialize(clean.current_records(raw_accidents(spark, tables_dir)), "current_records")
    kept = clean.deduplicate(clean.impute(current)).select("accident_index")
    return current.join(kept, "accident_index", "left_semi")


def accident_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every square kilometre with accidents, and whether it and its neighbours hold
    significantly more than average."""
    found = grid_hotspots(single_accidents(spark, tables_dir), "location_easting_osgr", "location_northing_osgr", 1000)
    return found.withColumnsRenamed({"points": "accidents", "nearby": "nearby_accidents"})


def severity_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each accident of the last quarter is serious or fatal, by
    what the accidents before it teach."""
    return risk.severity_risk(single_accidents(spark, tables_dir), dt.date(2011, 10, 1))


def imputation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the cleaning fills are right, measured on a tenth of the accidents,
    whose known values are hidden in turn."""
    current = materialize(clean.current_records(raw_accidents(spark, tables_dir)), "current_records")
    return accuracy.imputation_accuracy(current, F.col("accident_index").endswith("0"))


def profile_areas(accidents: DataFrame, england: DataFrame, wales: DataFrame, mood: DataFrame) -> DataFrame:
    """Every census area with its deprivation rank, population, mood indicator and
    accidents. Accidents are counted per area before the join."""
    areas = england.select(F.lit("England").alias("nation"), "lsoacode", F.col("ladname").alias("district"), "edust_rank").unionByName(
        wales.select(F.lit("Wales").alias("nation"), F.col("local_area_2011_lsoa").alias("lsoacode"), F.col("local_authority").alias("district"), F.col("education").alias("edust_rank"))
    )
    people = mood.select(F.col("lower_super_output_area").alias("lsoacode"), "population_2010", "mood_anxiety_indicator")
    counts = accidents.groupBy(F.col("lsoa_of_accident_location").alias("lsoacode")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("accident_severity") == "Fatal").alias("fatal"),
        F.count_if(F.col("accident_severity") == "Serious").alias("serious"),
        F.sum("number_of_casualties").alias("casualties"),
    )
    joined = areas.join(people, "lsoacode", "left").join(counts, "lsoacode", "left").fillna(0, ["accidents", "fatal", "serious", "casualties"])
    rate = F.when(F.col("population_2010") != 0, 1000 * F.col("accidents") / F.col("population_2010"))
    columns = ["nation", "lsoacode", "district", "edust_rank", "population_2010", "mood_anxiety_indicator", "accidents", "fatal", "serious", "casualties"]
    return joined.select(*columns, rate.alias("accidents_per_1000"))


def area_safety_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One table of all areas to compare their accidents with who lives there."""
    areas = [table(spark, tables_dir, name) for name in ("lsoa_england", "lsoa_wales", "lsoa_mood")]
    return profile_areas(single_accidents(spark, tables_dir), *areas)
