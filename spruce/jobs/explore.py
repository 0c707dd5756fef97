"""Exploration jobs over current records (the latest delivery per accident):
derived parts, flags, sentinels, encodings, shares, cross tabs and
missingness analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.functions.dates import day_of, month_of, time_parts as _time_parts
from spruce.functions.flags import flag_both
from spruce.functions.text import sentinel_to_null as _sentinel_to_null
from spruce.jobs.common import CURRENT_SQL, current_accidents
from spruce.operators import profile
from spruce.operators.encode import fit_vocabularies, label_encode_fitted, label_encode_mapping, one_hot_columns
from spruce.operators.relational import sort_limit
from spruce.operators.stats import missingness_chi_square as _chi_square
from spruce.plans.clean import LIGHT_UNKNOWN, MISSING, UNKNOWN_CODE
from spruce.plans.encode import DARK_UNLIT, RAIN, SEVERITY_CODES

# Which texts mean "unknown" in which column; the same text elsewhere is a category.
SENTINELS = {
    "light_conditions": [LIGHT_UNKNOWN],
    "road_surface_conditions": [MISSING],
    "trunk_road_flag": [MISSING],
    "lsoa_of_accident_location": [UNKNOWN_CODE],
    "local_authority_highway": [UNKNOWN_CODE],
}

# Categorical columns tested against the missingness flags.
CHI_SQUARE_COLUMNS = [
    "police_force",
    "accident_severity",
    "day_of_week",
    "first_road_class",
    "road_type",
    "junction_detail",
    "junction_control",
    "second_road_class",
    "light_conditions",
    "weather_conditions",
    "road_surface_conditions",
    "urban_or_rural_area",
    "trunk_road_flag",
]


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month and day of month of each accident date."""
    cur = current_accidents(spark, tables_dir, ["date"])
    return cur.select("accident_index", month_of("date").alias("Month"), day_of("date").alias("Day"))


DATE_PARTS_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index, CAST(month(date) AS INTEGER) AS Month, CAST(day(date) AS INTEGER) AS Day FROM cur"""


def time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour and minute from the H:MM time text."""
    cur = current_accidents(spark, tables_dir, ["time"])
    hour, minute = _time_parts("time")
    return cur.select("accident_index", hour.alias("Hour"), minute.alias("Minutes"))


TIME_PARTS_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index,
  CASE WHEN regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{2}}') THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS Hour,
  CASE WHEN regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{2}}') THEN CAST(split_part(time, ':', 2) AS INTEGER) END AS Minutes
FROM cur"""


def flag_dark_and_raining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for rain in unlit darkness, else 0."""
    cur = current_accidents(spark, tables_dir, ["weather_conditions", "light_conditions"])
    return cur.select(
        "accident_index", flag_both("weather_conditions", RAIN, "light_conditions", DARK_UNLIT).alias("is_Dark_and_Raining")
    )


FLAG_DARK_AND_RAINING_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index, CAST(coalesce(
  weather_conditions IN ('Raining + high winds', 'Raining no high winds')
  AND light_conditions IN ('Darkness - lights unlit', 'Darkness - no lighting'), false) AS INTEGER) AS is_Dark_and_Raining
FROM cur"""


def sentinel_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five columns whose sentinel texts mean unknown, as nulls."""
    cur = current_accidents(spark, tables_dir, list(SENTINELS))
    return cur.select("accident_index", *[_sentinel_to_null(c, s).alias(c) for c, s in SENTINELS.items()])


SENTINEL_TO_NULL_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index,
  nullif(light_conditions, 'Darkness - lighting unknown') AS light_conditions,
  nullif(road_surface_conditions, 'Data missing or out of range') AS road_surface_conditions,
  nullif(trunk_road_flag, 'Data missing or out of range') AS trunk_road_flag,
  nullif(lsoa_of_accident_location, '-1') AS lsoa_of_accident_location,
  nullif(local_authority_highway, '-1') AS local_authority_highway
FROM cur"""


def impute_second_road_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing second road numbers marked with the text -1."""
    cur = current_accidents(spark, tables_dir, ["second_road_number"])
    return cur.select("accident_index", F.coalesce("second_road_number", F.lit(UNKNOWN_CODE)).alias("second_road_number"))


IMPUTE_SECOND_ROAD_NUMBER_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index, coalesce(second_road_number, '-1') AS second_road_number FROM cur"""


def label_encode_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity coded by the fixed mapping Slight 1, Serious 2, Fatal 3."""
    cur = current_accidents(spark, tables_dir, ["accident_severity"]).select("accident_index", "accident_severity")
    encoded, _ = label_encode_mapping(cur, "accident_severity", SEVERITY_CODES)
    return encoded


LABEL_ENCODE_SEVERITY_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index,
  CAST(CASE accident_severity WHEN 'Slight' THEN 1 WHEN 'Serious' THEN 2 WHEN 'Fatal' THEN 3 END AS INTEGER) AS accident_severity
FROM cur"""


def label_encode_police_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Police forces coded 0..k-1 in sorted order of the observed names."""
    cur = current_accidents(spark, tables_dir, ["police_force"]).select("accident_index", "police_force")
    encoded, _ = label_encode_fitted(cur, "police_force")
    return encoded


LABEL_ENCODE_POLICE_FORCE_SQL = f"""WITH {CURRENT_SQL},
codes AS (
  SELECT police_force, CAST(row_number() OVER (ORDER BY police_force) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT police_force FROM cur WHERE police_force IS NOT NULL))
SELECT accident_index, code AS police_force FROM cur LEFT JOIN codes USING (police_force)"""


def one_hot_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-of-week indicators, the first level dropped as the baseline."""
    cur = current_accidents(spark, tables_dir, ["day_of_week"]).select("accident_index", "day_of_week")
    levels = fit_vocabularies(cur, ["day_of_week"])["day_of_week"]
    return cur.select("accident_index", *[e.alias(n) for n, e in one_hot_columns("day_of_week", levels, drop_first=True)])


ONE_HOT_DAY_OF_WEEK_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index,
""" + ",\n".join(
    f"  CAST(coalesce(day_of_week = '{d}', false) AS INTEGER) AS day_of_week_{d}"
    for d in ["Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]
) + "\nFROM cur"


def severity_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and share of each severity, largest first."""
    cur = current_accidents(spark, tables_dir, ["accident_severity"])
    return profile.value_counts(cur, "accident_severity", "rows", "share").orderBy(F.desc("rows"), "accident_severity")


SEVERITY_VALUE_COUNTS_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_severity, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE accident_severity IS NOT NULL GROUP BY accident_severity"""


def severity_share_by_light(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of each severity within each lighting condition."""
    cur = current_accidents(spark, tables_dir, ["light_conditions", "accident_severity"])
    return profile.group_percentages(cur, "light_conditions", "accident_severity")


SEVERITY_SHARE_BY_LIGHT_SQL = f"""WITH {CURRENT_SQL}
SELECT light_conditions, accident_severity,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY light_conditions) AS percent
FROM cur WHERE light_conditions IS NOT NULL AND accident_severity IS NOT NULL
GROUP BY light_conditions, accident_severity"""


def hour_severity_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled counts by hour of day and severity."""
    cur = current_accidents(spark, tables_dir, ["time", "accident_severity"])
    hour, _ = _time_parts("time")
    return profile.crosstab(cur.select(hour.alias("Hour"), "accident_severity"), "Hour", "accident_severity")


HOUR_SEVERITY_CROSSTAB_SQL = f"""WITH {CURRENT_SQL},
h AS (
  SELECT CASE WHEN regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{2}}') THEN CAST(split_part(time, ':', 1) AS INTEGER) END AS Hour,
         accident_severity FROM cur)
SELECT Hour, count(*) FILTER (WHERE accident_severity = 'Fatal') AS Fatal,
  count(*) FILTER (WHERE accident_severity = 'Serious') AS Serious,
  count(*) FILTER (WHERE accident_severity = 'Slight') AS Slight
FROM h WHERE Hour IS NOT NULL AND accident_severity IS NOT NULL GROUP BY Hour"""


def missing_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where values are missing: percent missing per group of another column."""
    cur = current_accidents(spark, tables_dir, ["road_type", "first_road_class", "weather_conditions", "road_surface_conditions", "trunk_road_flag", "speed_limit"])
    return profile.missing_rate_by_group(
        cur,
        [
            ("road_type", "first_road_class", F.col("road_type").isNull()),
            ("weather_conditions", "road_surface_conditions", F.col("weather_conditions").isNull()),
            ("trunk_road_flag", "speed_limit", F.coalesce(F.col("trunk_road_flag") == F.lit(MISSING), F.lit(True))),
        ],
    )


MISSING_RATE_BY_GROUP_SQL = f"""WITH {CURRENT_SQL}
SELECT 'road_type' AS target, first_road_class AS group_value, 100.0 * avg(CAST(road_type IS NULL AS INTEGER)) AS missing_percent
FROM cur WHERE first_road_class IS NOT NULL GROUP BY first_road_class
UNION ALL
SELECT 'weather_conditions', road_surface_conditions, 100.0 * avg(CAST(weather_conditions IS NULL AS INTEGER))
FROM cur WHERE road_surface_conditions IS NOT NULL GROUP BY road_surface_conditions
UNION ALL
SELECT 'trunk_road_flag', CAST(speed_limit AS VARCHAR),
  100.0 * avg(CAST(trunk_road_flag IS NULL OR trunk_road_flag = 'Data missing or out of range' AS INTEGER))
FROM cur WHERE speed_limit IS NOT NULL GROUP BY speed_limit"""


def missing_counts_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts with unknown area codes: unknown and known counts."""
    cur = current_accidents(spark, tables_dir, ["local_authority_district", "lsoa_of_accident_location"])
    missing = F.coalesce(F.col("lsoa_of_accident_location") == F.lit(UNKNOWN_CODE), F.lit(True))
    return profile.missing_counts_by_group(cur, "local_authority_district", missing)


MISSING_COUNTS_BY_GROUP_SQL = f"""WITH {CURRENT_SQL}
SELECT local_authority_district,
  count(*) FILTER (WHERE lsoa_of_accident_location IS NULL OR lsoa_of_accident_location = '-1') AS missing,
  count(*) FILTER (WHERE NOT (lsoa_of_accident_location IS NULL OR lsoa_of_accident_location = '-1')) AS available
FROM cur WHERE local_authority_district IS NOT NULL GROUP BY local_authority_district
HAVING count(*) FILTER (WHERE lsoa_of_accident_location IS NULL OR lsoa_of_accident_location = '-1') > 0"""


def missingness_contrast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First road class shares where road type is missing, present and overall."""
    cur = current_accidents(spark, tables_dir, ["first_road_class", "road_type"])
    return profile.missingness_contrast(
        cur, "first_road_class", F.col("road_type").isNull(), ("share_missing", "share_present", "share_overall")
    )


MISSINGNESS_CONTRAST_SQL = f"""WITH {CURRENT_SQL},
c AS (SELECT first_road_class, road_type IS NULL AS m FROM cur WHERE first_road_class IS NOT NULL),
per AS (SELECT first_road_class, count(*) FILTER (WHERE m) AS a, count(*) FILTER (WHERE NOT m) AS b, count(*) AS t
        FROM c GROUP BY first_road_class)
SELECT first_road_class,
  a / nullif(sum(a) OVER (), 0) AS share_missing,
  b / nullif(sum(b) OVER (), 0) AS share_present,
  t / nullif(sum(t) OVER (), 0) AS share_overall
FROM per"""


def missingness_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chi-square tests of missing second road numbers and road types
    against each categorical column."""
    cur = current_accidents(spark, tables_dir, CHI_SQUARE_COLUMNS + ["second_road_number"])
    flags = [
        ("second_road_number", F.col("second_road_number").isNull()),
        ("road_type", F.col("road_type").isNull()),
    ]
    return _chi_square(cur, flags, CHI_SQUARE_COLUMNS)


def largest_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred accidents with the most casualties, then vehicles."""
    cur = current_accidents(spark, tables_dir, ["number_of_casualties", "number_of_vehicles"])
    order = [
        F.col("number_of_casualties").desc_nulls_last(),
        F.col("number_of_vehicles").desc_nulls_last(),
        F.col("accident_index").asc(),
    ]
    top = sort_limit(cur.select("accident_index", "number_of_casualties", "number_of_vehicles"), order, 100, "position")
    return top.select("accident_index", "position", "number_of_casualties", "number_of_vehicles")


LARGEST_ACCIDENTS_SQL = f"""WITH {CURRENT_SQL}
SELECT accident_index, CAST(row_number() OVER (
    ORDER BY number_of_casualties DESC NULLS LAST, number_of_vehicles DESC NULLS LAST, accident_index) AS INTEGER) AS position,
  number_of_casualties, number_of_vehicles
FROM cur QUALIFY position <= 100"""
