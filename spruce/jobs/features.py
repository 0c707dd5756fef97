"""Jobs of the feature recipe: the feature and lookup tables, their parts,
and decoding them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.functions.dates import split_key, utc_date
from spruce.functions.flags import flag_in
from spruce.functions.text import number_text_to_int
from spruce.jobs.common import raw_accidents
from spruce.jobs.stages import clean_table, features_and_lookup
from spruce.operators.codebook import extend_codebook, first_seen, read_codebook
from spruce.operators.encode import label_decode, one_hot_decode_expr, week_lookup as _week_lookup
from spruce.plans.encode import DAY_BASELINE, NO_NUMBER, WEATHER_BASELINE, WEEK_COLUMN, WEEKEND
from spruce.session import materialize, scratch_path
from spruce.sources.areas import lookup_slice as _lookup_slice
from spruce.sources.areas import read_lookup
from spruce.sources.sinks import write_csv


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table: codes, indicators and derived columns per accident."""
    features, _ = features_and_lookup(spark, tables_dir)
    return features


def build_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long lookup table of every encoding of the feature table."""
    _, lookup = features_and_lookup(spark, tables_dir)
    return lookup


#: Columns whose codes stay fixed once they are in the database, and what their unknown text is.
CODED_COLUMNS = [
    "police_force",
    "local_authority_district",
    "local_authority_ons_district",
    "local_authority_highway",
    "lsoa_of_accident_location",
    "speed_limit",
]
UNKNOWN_CODES = {"local_authority_highway": "-1", "lsoa_of_accident_location": "-1"}


def extend_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored label codes after all monthly batches of the feed. The months of
    each year are loaded together, the oldest first; codes never change."""
    month = F.date_format(utc_date("received_at"), "yyyy-MM")
    values = materialize(first_seen(raw_accidents(spark, tables_dir), CODED_COLUMNS, month, UNKNOWN_CODES), "values")
    path, year = scratch_path(spark, "codebook"), F.substring("first_batch", 1, 4)
    for row in sorted(values.select(year.alias("year")).distinct().collect()):
        extend_codebook(values.filter(year == row.year), path)
    return read_codebook(spark, path)


EXTEND_LOOKUP_TABLE_SQL = "WITH seen AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS Value, {'speed_limit' if c == 'speed_limit' else 'NULL::INTEGER'} AS number, "
    f"min(strftime(timezone('UTC', received_at), '%Y-%m')) AS first_batch FROM accidents "
    f"WHERE {c} IS NOT NULL{f" AND {c} <> '{UNKNOWN_CODES[c]}'" if c in UNKNOWN_CODES else ''} GROUP BY {c}"
    for c in CODED_COLUMNS
) + """)
SELECT column_name, Value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY first_batch, number, Value) - 1 AS INTEGER) AS Encoding, first_batch
FROM seen"""


def week_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup rows describing each observed week by its first and last date."""
    return _week_lookup(clean_table(spark, tables_dir), "date", WEEK_COLUMN)


def flag_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 for accidents on a Saturday or Sunday, else 0."""
    clean = clean_table(spark, tables_dir)
    return clean.select("accident_index", flag_in("day_of_week", WEEKEND).alias("is_Weekend"))


def road_numbers_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road numbers as integers, the no-number sentence as 0."""
    clean = clean_table(spark, tables_dir)
    return clean.select(
        "accident_index",
        number_text_to_int("first_road_number", [NO_NUMBER]).alias("first_road_number"),
        number_text_to_int("second_road_number", [NO_NUMBER]).alias("second_road_number"),
    )


def split_accident_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 4-character year and the reference, restored from the key."""
    clean = clean_table(spark, tables_dir)
    year, ref = split_key("accident_index")
    return clean.select("accident_index", year.alias("accident_year"), ref.alias("accident_reference"))


def label_decode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity, speed limit and district restored from their codes."""
    features, lookup = features_and_lookup(spark, tables_dir)
    cols = ["accident_severity", "speed_limit", "local_authority_ons_district"]
    out = features.select("accident_index", *cols)
    for c in cols:
        out = label_decode(out, c, lookup)
    return out


def one_hot_decode_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather and day of week collapsed back from their indicators."""
    features, _ = features_and_lookup(spark, tables_dir)
    return features.select(
        "accident_index",
        one_hot_decode_expr(features.columns, "weather_conditions_", WEATHER_BASELINE).alias("weather_conditions"),
        one_hot_decode_expr(features.columns, "day_of_week_", DAY_BASELINE).alias("day_of_week"),
    )


def lookup_slice(spark: SparkSession, tables_dir: str, column_name: str = "lsoa_of_accident_location") -> DataFrame:
    """The saved lookup table's entries for one column, read back from CSV."""
    _, lookup = features_and_lookup(spark, tables_dir)
    path = scratch_path(spark, "lookup_csv")
    write_csv(lookup, path)
    return _lookup_slice(read_lookup(spark, path, "csv"), column_name)

