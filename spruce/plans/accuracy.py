"""How often the cleaning recipe's fills are right."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.plans.clean import IMPUTE_STEPS, MISSING, UNKNOWN_CODE, apply_step

#: The steps that can be tested, and the text that stands for a missing value in each.
TESTED_STEPS = {
    "road_type": None,
    "weather_conditions": None,
    "road_surface_conditions": MISSING,
    "trunk_road_flag": MISSING,
    "lsoa_of_accident_location": UNKNOWN_CODE,
    "local_authority_highway": UNKNOWN_CODE,
}


def _test(before: DataFrame, step: str, hide: Column) -> DataFrame:
    """One row for ``step``: its known values are hidden where ``hide`` is true, and
    the step is fitted and applied to what is left."""
    unknown = F.lit(TESTED_STEPS[step]).cast("string")
    known = F.col(step).isNotNull() & ~F.col(step).eqNullSafe(unknown)
    marked = before.withColumns({"__truth": F.when(known, F.col(step)), "__hidden": known & F.coalesce(hide, F.lit(False))})
    filled = apply_step(marked.withColumn(step, F.when(F.col("__hidden"), unknown).otherwise(F.col(step))), step)
    # Values are counted first, so the most frequent one left is found among few rows.
    values = filled.filter(F.col("__truth").isNotNull()).groupBy("__truth").agg(
        F.count_if("__hidden").alias("hidden"),
        F.count_if(F.col("__hidden") & F.col(step).eqNullSafe(F.col("__truth"))).alias("correct"),
        F.count_if(~F.col("__hidden")).alias("left"),
    )
    usual = F.min(F.when(F.col("left") > 0, F.struct(-F.col("left"), "__truth", "hidden")))
    total = values.agg(F.coalesce(F.sum("hidden"), F.lit(0)).alias("hidden"), F.coalesce(F.sum("correct"), F.lit(0)).alias("correct"), usual.alias("usual"))
    share = F.when(F.col("hidden") > 0, F.col("correct") / F.col("hidden"))
    baseline = F.when(F.col("hidden") > 0, F.coalesce("usual.hidden", F.lit(0)) / F.col("hidden"))
    return total.select(F.lit(step).alias("column_name"), "hidden", "correct", share.alias("accuracy"), baseline.alias("baseline_accuracy"))


def imputation_accuracy(current: DataFrame, hide: Column) -> DataFrame:
    """``(column_name, hidden, correct, accuracy, baseline_accuracy)`` for each of
    ``TESTED_STEPS``.

    Each step gets the rows it gets in the recipe, but for the known values of
    its column in the rows that ``hide`` picks. ``baseline_accuracy`` is what the
    most frequent value left would get right. ``current`` should be materialized."""
    tests, rows = [], current
    for step in IMPUTE_STEPS:
        if step in TESTED_STEPS:
            tests.append(_test(rows, step, hide))
        rows = apply_step(rows, step)
    return functools.reduce(DataFrame.unionByName, tests)
