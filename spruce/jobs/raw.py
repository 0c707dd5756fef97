"""Jobs on the delivered accident feed: reading, merging to current records,
validation and whole-table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spruce.functions.dates import utc_date
from spruce.jobs.common import CURRENT_SQL, RAW_SQL, raw_accidents
from spruce.operators import profile
from spruce.operators.dedup import latest_per_key
from spruce.operators.history import version_history
from spruce.operators.validate import validate_accidents
from spruce.session import materialize, scratch_path
from spruce.sources.accidents import ACCIDENT_COLUMNS, ACCIDENT_FIELDS, ARRIVAL, KEY, read_delivered, table_path
from spruce.sources.batches import add_batch, read_batches

NUMERIC_COLUMNS = [
    "location_easting_osgr",
    "location_northing_osgr",
    "longitude",
    "latitude",
    "number_of_vehicles",
    "number_of_casualties",
    "speed_limit",
    "accident_year",
]

# Text columns profiled for sentinel discovery (keys are left out).
PROFILED_TEXT_COLUMNS = [
    n for n, t in ACCIDENT_FIELDS if isinstance(t, T.StringType) and n not in ("accident_index", "accident_reference", "date")
]

_SPARK_TYPE_NAMES = {"date": "date", **{n: t.simpleString() for n, t in ACCIDENT_FIELDS if n != "date"}}


def read_raw_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with the declared schema and the date parsed."""
    return raw_accidents(spark, tables_dir)


READ_RAW_ACCIDENTS_SQL = f"WITH {RAW_SQL} SELECT * FROM raw"


def upsert_latest_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed table of current records: per accident, its latest delivery.

    The deliveries of each arrival year are added to the stored table in turn, as
    they would arrive. Each batch is reduced to its latest rows and written by
    itself, so it costs the same however much is stored."""
    raw = raw_accidents(spark, tables_dir)
    path, arrived = scratch_path(spark, "current"), F.year(utc_date(F.col("received_at")))
    for year in sorted(r[0] for r in raw.select(arrived).distinct().collect()):
        add_batch(latest_per_key(raw.filter(arrived == year), KEY, ARRIVAL), path, str(year))
    return latest_per_key(read_batches(spark, path, raw.schema), KEY, ARRIVAL)


UPSERT_LATEST_ACCIDENTS_SQL = f"WITH {CURRENT_SQL} SELECT * FROM cur"


def accident_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each accident record and when it was valid, so that a
    report can be made again as of any time."""
    return version_history(raw_accidents(spark, tables_dir), KEY, ARRIVAL)


_VALUES = [c for c in ACCIDENT_COLUMNS if c not in (KEY, ARRIVAL)]
_RECORD = ", ".join(_VALUES)
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM before.{c} THEN '{c}' END" for c in _VALUES)

ACCIDENT_VERSION_HISTORY_SQL = f"""WITH {RAW_SQL},
deliveries AS (
  SELECT DISTINCT ON (accident_index, received_at) accident_index, received_at, {_RECORD},
    {{{", ".join(f"'{c}': {c}" for c in _VALUES)}}} AS record
  FROM raw),
ordered AS (
  SELECT *, lag(record) OVER w AS before, row_number() OVER w AS place
  FROM deliveries WINDOW w AS (PARTITION BY accident_index ORDER BY received_at)),
versions AS (
  SELECT *, CASE WHEN place > 1 THEN concat_ws(',', {_CHANGES}) END AS changed FROM ordered)
SELECT accident_index, CAST(row_number() OVER w AS INTEGER) AS version, received_at AS valid_from,
  lead(received_at) OVER w AS valid_to, changed AS changed_columns, {_RECORD}
FROM versions WHERE changed IS NULL OR changed <> ''
WINDOW w AS (PARTITION BY accident_index ORDER BY received_at)"""


def validate_raw_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined delivered rows with the rules they break. Both they and the
    valid rows, unchanged, are written for the steps that follow."""
    delivered = read_delivered(spark, table_path(tables_dir, "accidents"))
    valid, quarantined = validate_accidents(delivered)
    materialize(valid, "valid")
    return materialize(quarantined, "quarantined")


VALIDATE_RAW_ACCIDENTS_SQL = """
WITH t AS (
  SELECT accident_index, received_at, day_of_week, time, accident_severity, speed_limit,
         number_of_vehicles, number_of_casualties,
         CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS d, accident_year
  FROM accidents),
r AS (
  SELECT accident_index, received_at,
    (d IS NULL OR accident_year IS NULL OR year(d) <> accident_year) AS bad_date,
    d, day_of_week, time, accident_severity, speed_limit, number_of_vehicles, number_of_casualties
  FROM t),
flags AS (
  SELECT accident_index, received_at,
    bad_date,
    (NOT bad_date AND (day_of_week IS NULL OR day_of_week <> dayname(d))) AS bad_weekday,
    (time IS NULL OR NOT regexp_full_match(time, '([01]?[0-9]|2[0-3]):[0-5][0-9]')) AS bad_time,
    (accident_severity IS NULL OR accident_severity NOT IN ('Slight', 'Serious', 'Fatal')) AS bad_severity,
    (speed_limit IS NULL OR speed_limit NOT IN (20, 30, 40, 50, 60, 70)) AS bad_speed,
    (number_of_vehicles IS NULL OR number_of_casualties IS NULL OR number_of_vehicles < 1 OR number_of_casualties < 1) AS bad_count
  FROM r)
SELECT accident_index, received_at,
  concat_ws(',',
    CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_weekday THEN 'bad_weekday' END,
    CASE WHEN bad_time THEN 'bad_time' END, CASE WHEN bad_severity THEN 'bad_severity' END,
    CASE WHEN bad_speed THEN 'bad_speed' END, CASE WHEN bad_count THEN 'bad_count' END) AS reasons
FROM flags
WHERE bad_date OR bad_weekday OR bad_time OR bad_severity OR bad_speed OR bad_count
"""


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, and Spark type and non-null count of every column."""
    return profile.table_profile(raw_accidents(spark, tables_dir))


TABLE_PROFILE_SQL = f"WITH {RAW_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{_SPARK_TYPE_NAMES[c]}' AS data_type, count({c}) AS non_null, count(*) AS rows FROM raw"
    for c in ACCIDENT_COLUMNS
)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of true nulls in every column."""
    return profile.null_profile(raw_accidents(spark, tables_dir))


NULL_PROFILE_SQL = f"WITH {RAW_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * (count(*) - count({c})) / count(*) AS missing_percent FROM raw"
    for c in ACCIDENT_COLUMNS
)


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value of each text column with its frequency."""
    return profile.distinct_values(raw_accidents(spark, tables_dir), PROFILED_TEXT_COLUMNS)


DISTINCT_VALUES_SQL = f"WITH {RAW_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM raw GROUP BY {c}" for c in PROFILED_TEXT_COLUMNS
)


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    return profile.distinct_counts(raw_accidents(spark, tables_dir))


DISTINCT_COUNTS_SQL = f"WITH {RAW_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct FROM raw" for c in ACCIDENT_COLUMNS
)


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct non-null values per column."""
    return profile.distinct_counts(raw_accidents(spark, tables_dir), approximate=True)


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of every numeric column with exact quartiles."""
    return profile.describe(raw_accidents(spark, tables_dir), NUMERIC_COLUMNS)


def _describe_sql(source: str, columns: list[str], extra: str = "") -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {extra}'{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean, stddev_samp({c})::DOUBLE AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, quantile_cont({c}, 0.5)::DOUBLE AS q50, "
        f"quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM {source}"
        for c in columns
    )


DESCRIBE_NUMERIC_SQL = f"WITH {RAW_SQL}\n" + _describe_sql("raw", NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles (rank error <= n/10000)."""
    return profile.describe(raw_accidents(spark, tables_dir), NUMERIC_COLUMNS, approximate=True, accuracy=10_000)


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records reach the feed, per accident month.

    Each accident's first arrival and the date of its first delivered row
    come from one aggregate per key (combined map-side), then one aggregate
    per month.
    """
    raw = raw_accidents(spark, tables_dir)
    first = raw.groupBy("accident_index").agg(F.min(F.struct("received_at", "date")).alias("f"))
    delays = first.select(
        F.col("f.date").alias("d"), F.datediff(utc_date(F.col("f.received_at")), F.col("f.date")).alias("delay")
    ).where(F.col("d").isNotNull())
    return delays.groupBy(F.month("d").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > 30).alias("late"),
        (F.count_if(F.col("delay") > 30) / F.count(F.lit(1))).alias("late_share"),
        F.max("delay").cast("int").alias("max_delay_days"),
    )


LATE_ARRIVAL_SUMMARY_SQL = f"""WITH {RAW_SQL},
firsts AS (
  SELECT accident_index, arg_min(date, received_at) AS d, min(received_at) AS t FROM raw GROUP BY accident_index),
delays AS (
  SELECT d, CAST(CAST(timezone('UTC', t) AS DATE) - d AS INTEGER) AS delay FROM firsts WHERE d IS NOT NULL)
SELECT CAST(month(d) AS INTEGER) AS month, count(*) AS records, count(*) FILTER (WHERE delay > 30) AS late,
  (count(*) FILTER (WHERE delay > 30))::DOUBLE / count(*) AS late_share, max(delay)::INTEGER AS max_delay_days
FROM delays GROUP BY month(d)"""

