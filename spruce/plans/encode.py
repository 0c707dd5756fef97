"""The accident feature recipe: from the clean table to the feature table and
the lookup table that reverses every encoding.

* ``Week number``: the Sunday-first week of the date, with one lookup row
  per observed week.
* Given mappings (every entry gets a lookup row, observed or not).
* Indicators: three columns drop their first level; ten drop a named
  baseline level.
* Fitted codes 0..k-1 in sorted order for six columns.
* Road numbers to integers, the no-number sentence becoming 0.
* Derived ``is_Weekend``, ``is_Dark_and_Raining``, ``Month``, ``Day``,
  ``Hour`` and ``Minutes``; ``date`` and ``time`` are dropped.

All vocabularies are fitted in one pass over the clean table; the rest is a
single projection plus one broadcast join per fitted column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.functions.dates import day_of, month_of, time_parts, week_number
from spruce.functions.flags import flag_both, flag_in
from spruce.functions.text import number_text_to_int
from spruce.operators.encode import (
    apply_levels,
    fit_vocabularies,
    label_encode_distributed,
    lookup_frame,
    one_hot_columns,
    week_lookup,
    _text,
)

# The road-number text used when a road has no official number.
NO_NUMBER = "first_road_class is C or Unclassified. These roads do not have official numbers so recorded as zero "
WEEK_COLUMN = "Week number"

# Fixed label mappings: accident severity; trunk-road flag; police attendance; area type.
SEVERITY_CODES = {"Slight": 1, "Serious": 2, "Fatal": 3}
TRUNK_CODES = {"Non-trunk": 0, "Trunk (Roads managed by Highways England)": 1}
ATTENDED_CODES = {"No": 0, "Yes": 1}
URBAN_CODES = {"Rural": 0, "Urban": 1}

GIVEN_MAPPINGS = [
    ("accident_severity", "accident_severity", SEVERITY_CODES),
    ("trunk_road_flag", "trunk_road_flag", TRUNK_CODES),
    ("did_police_officer_attend_scene_of_accident", "did_police_officer_attend_scene_of_accident", ATTENDED_CODES),
    ("urban_or_rural_area", "is_Urban", URBAN_CODES),
]

# Indicator columns whose first level is the baseline.
FIRST_LEVEL_BASELINE = ["day_of_week", "road_surface_conditions", "road_type"]
# Indicator columns with a named baseline level.
NAMED_BASELINE = {
    "first_road_class": "Unclassified",
    "second_road_class": "-1",
    "light_conditions": "Daylight",
    "weather_conditions": "Other",
    "junction_detail": "Other junction",
    "junction_control": "Data missing or out of range",
    "pedestrian_crossing_human_control": "None within 50 metres ",
    "pedestrian_crossing_physical_facilities": "No physical crossing facilities within 50 metres",
    "special_conditions_at_site": "None",
    "carriageway_hazards": "None",
}
# The order indicator groups are appended in.
INDICATOR_ORDER = [
    "first_road_class",
    "second_road_class",
    "day_of_week",
    "road_surface_conditions",
    "road_type",
    "light_conditions",
    "weather_conditions",
    "junction_detail",
    "junction_control",
    "pedestrian_crossing_human_control",
    "pedestrian_crossing_physical_facilities",
    "special_conditions_at_site",
    "carriageway_hazards",
]
FITTED_CODES = [
    "police_force",
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
    "lsoa_of_accident_location",
    "speed_limit",
]

WEEKEND = ["Saturday", "Sunday"]
RAIN = ["Raining + high winds", "Raining no high winds"]
DARK_UNLIT = ["Darkness - lights unlit", "Darkness - no lighting"]
DAY_BASELINE = "Friday"
WEATHER_BASELINE = "Other"


def _baseline_for(col: str, levels: list) -> dict:
    if col in NAMED_BASELINE:
        base = NAMED_BASELINE[col]
        # A baseline the data never shows leaves every level as an indicator.
        return {"drop": base} if base in levels else {}
    return {"drop_first": True}


def build_lookup(clean: DataFrame, vocab: dict[str, list], extra: list[DataFrame] = ()) -> DataFrame:
    """The long lookup table of every encoding the recipe makes."""
    spark = clean.sparkSession
    rows = []
    for _, out, mapping in GIVEN_MAPPINGS:
        rows += [(out, k, v) for k, v in mapping.items()]
    for c in FITTED_CODES:
        if c in vocab:
            rows += [(c, _text(v), i) for i, v in enumerate(vocab[c])]
    out = week_lookup(clean, "date", WEEK_COLUMN).unionByName(lookup_frame(spark, rows))
    for part in extra:
        out = out.unionByName(part)
    return out


def encode_features(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Feature table and lookup table from the clean accident table.

    Vocabularies are collected in one pass; if the fitted-code columns hold
    more distinct values than can be collected, those columns are numbered
    by the distributed dense ranking instead."""
    coded = clean
    extra = []
    try:
        vocab = fit_vocabularies(clean, INDICATOR_ORDER + FITTED_CODES)
        for c in FITTED_CODES:
            coded = apply_levels(coded, c, vocab[c])
    except ValueError:
        vocab = fit_vocabularies(clean, INDICATOR_ORDER)
        for c in FITTED_CODES:
            coded, part = label_encode_distributed(coded, c)
            extra.append(part)
    lookup = build_lookup(clean, vocab, extra)

    given = {src: (out, mapping) for src, out, mapping in GIVEN_MAPPINGS}
    hour, minute = time_parts("time")
    base_cols = []
    for c in clean.columns:
        if c in INDICATOR_ORDER or c in ("date", "time", "received_at"):
            continue
        if c in given:
            out, mapping = given[c]
            m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
            base_cols.append(F.try_element_at(m, F.col(c)).cast("int").alias(out))
        elif c in ("first_road_number", "second_road_number"):
            base_cols.append(number_text_to_int(c, [NO_NUMBER]).alias(c))
        else:
            base_cols.append(F.col(c))
    indicators = [
        e.alias(n) for c in INDICATOR_ORDER for n, e in one_hot_columns(c, vocab[c], **_baseline_for(c, vocab[c]))
    ]
    derived = [
        week_number("date").alias(WEEK_COLUMN),
        *indicators,
        flag_in("day_of_week", WEEKEND).alias("is_Weekend"),
        flag_both("weather_conditions", RAIN, "light_conditions", DARK_UNLIT).alias("is_Dark_and_Raining"),
        month_of("date").alias("Month"),
        day_of("date").alias("Day"),
        hour.alias("Hour"),
        minute.alias("Minutes"),
    ]
    features = coded.select(*base_cols, *derived)
    return features, lookup


def indicator_columns(features: DataFrame, prefix: str) -> list[str]:
    return [c for c in features.columns if c.startswith(prefix)]


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
