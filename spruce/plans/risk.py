"""How likely an accident is to be serious or fatal, learnt from earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.functions.dates import time_parts
from spruce.session import materialize

SEVERE = ["Serious", "Fatal"]
#: Columns whose labels are features as they stand. Places are left out: their
#: hundreds of levels fit chance rather than risk.
LABELS = [
    "day_of_week",
    "first_road_class",
    "road_type",
    "speed_limit",
    "junction_detail",
    "junction_control",
    "second_road_class",
    "pedestrian_crossing_human_control",
    "pedestrian_crossing_physical_facilities",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "special_conditions_at_site",
    "carriageway_hazards",
    "urban_or_rural_area",
    "did_police_officer_attend_scene_of_accident",
    "trunk_road_flag",
]
#: Counts from here on share a level.
MOST = 5
#: Places that feature levels are hashed to, and the weight of the penalty.
PLACES, PENALTY = 1 << 12, 1e-3


def _features(accidents: DataFrame) -> DataFrame:
    """Text levels only: a null, or a level not seen in training, adds nothing."""
    hour, _ = time_parts("time")
    levels = {c: F.col(c).cast("string") for c in LABELS}
    levels |= {c: F.least(F.col(c), F.lit(MOST)).cast("string") for c in ("number_of_vehicles", "number_of_casualties")}
    levels |= {"hour": hour.cast("string"), "road_and_speed": F.concat_ws(" ", "road_type", "speed_limit", "urban_or_rural_area")}
    severe = F.col("accident_severity").isin(SEVERE).cast("int")
    rows = accidents.select("accident_index", "date", severe.alias("actual"), *[v.alias(c) for c, v in levels.items()])
    return FeatureHasher(inputCols=list(levels), outputCol="features", numFeatures=PLACES).transform(rows).select("accident_index", "date", "actual", "features")


def severity_risk(accidents: DataFrame, split: dt.date) -> DataFrame:
    """``(accident_index, actual, probability)`` of every accident from ``split`` on.

    ``actual`` is 1 for a serious or fatal accident, else 0. The model is a logistic
    regression fitted by Spark on the accidents before ``split`` and on nothing
    else. Rows without a date or a known severity are left out. Without earlier
    accidents, every probability is one half."""
    known = accidents.filter(F.col("date").isNotNull() & F.col("accident_severity").isin("Slight", *SEVERE))
    rows = materialize(_features(known), "features")
    earlier, later = rows.filter(F.col("date") < F.lit(split)), rows.filter(F.col("date") >= F.lit(split))
    if earlier.isEmpty():
        return later.select("accident_index", "actual", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="actual", regParam=PENALTY, maxIter=50, family="binomial").fit(earlier)
    scored = model.transform(later)
    return scored.select("accident_index", "actual", vector_to_array("probability")[1].alias("probability"))
