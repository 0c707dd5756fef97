"""Reading the road-accident feed with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spruce.functions.dates import parse_date
from spruce.sources.sinks import CSV_FILE_ROWS, CSV_TEXT_OPTIONS, read_csv

# The accident feed as delivered: 37 columns; `date` arrives as DD/MM/YYYY text.
ACCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("accident_index", T.StringType()),
    ("accident_year", T.IntegerType()),
    ("accident_reference", T.StringType()),
    ("location_easting_osgr", T.DoubleType()),
    ("location_northing_osgr", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("latitude", T.DoubleType()),
    ("police_force", T.StringType()),
    ("accident_severity", T.StringType()),
    ("number_of_vehicles", T.IntegerType()),
    ("number_of_casualties", T.IntegerType()),
    ("date", T.StringType()),
    ("day_of_week", T.StringType()),
    ("time", T.StringType()),
    ("local_authority_district", T.StringType()),
    ("local_authority_ons_district", T.StringType()),
    ("local_authority_highway", T.StringType()),
    ("first_road_class", T.StringType()),
    ("first_road_number", T.StringType()),
    ("road_type", T.StringType()),
    ("speed_limit", T.IntegerType()),
    ("junction_detail", T.StringType()),
    ("junction_control", T.StringType()),
    ("second_road_class", T.StringType()),
    ("second_road_number", T.StringType()),
    ("pedestrian_crossing_human_control", T.StringType()),
    ("pedestrian_crossing_physical_facilities", T.StringType()),
    ("light_conditions", T.StringType()),
    ("weather_conditions", T.StringType()),
    ("road_surface_conditions", T.StringType()),
    ("special_conditions_at_site", T.StringType()),
    ("carriageway_hazards", T.StringType()),
    ("urban_or_rural_area", T.StringType()),
    ("did_police_officer_attend_scene_of_accident", T.StringType()),
    ("trunk_road_flag", T.StringType()),
    ("lsoa_of_accident_location", T.StringType()),
    ("received_at", T.TimestampType()),
]

DELIVERED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_FIELDS])
ACCIDENT_COLUMNS = [n for n, _ in ACCIDENT_FIELDS]
KEY = "accident_index"
ARRIVAL = "received_at"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def typed_accidents(delivered: DataFrame) -> DataFrame:
    """Delivered rows to typed rows: the day-first date text becomes a date
    (null where it is not a real date) and NaN in a double column becomes
    null. Every other value is kept exactly as delivered."""
    out = []
    for name, dtype in ACCIDENT_FIELDS:
        c = F.col(name)
        if name == "date":
            c = parse_date(c)
        elif isinstance(dtype, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        out.append(c.alias(name))
    return delivered.select(*out)


def read_delivered(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """The feed as delivered, read with the declared schema (no inference)."""
    return spark.read.format(fmt).schema(DELIVERED_SCHEMA).options(**options).load(path)


def read_raw_accidents(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every delivered row, repeats included, typed by ``typed_accidents``."""
    return typed_accidents(read_delivered(spark, path, fmt, **options))


# Arrival times in CSV files: UTC with microseconds, whatever the session's zone.
CSV_TIMES = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def write_accident_csv(delivered: DataFrame, path: str) -> None:
    """Write delivered rows as CSV files with a header, the form in which police
    forces send them. Null is an empty field, empty text a quoted one."""
    delivered.select(*ACCIDENT_COLUMNS).write.options(**CSV_TEXT_OPTIONS, **CSV_TIMES, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_accident_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Every row of the CSV files in ``path``, typed by ``typed_accidents``.

    Columns must stand in the declared order under their names. A field that
    does not fit its type ends the read with an error, so that no value is lost
    unseen. Files whose rows end differently need the option ``lineSep``."""
    strict = {"mode": "FAILFAST", "enforceSchema": False}
    return typed_accidents(read_csv(spark, path, DELIVERED_SCHEMA, **CSV_TIMES, **strict, **options))
