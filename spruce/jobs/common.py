"""Loading the tables a job reads from a folder of Parquet tables, and the
SQL fragments the DuckDB check queries share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spruce.plans.clean import current_records
from spruce.sources.accidents import read_raw_accidents, table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_accidents(spark, table_path(tables_dir, "accidents"))


def current_accidents(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current records (latest delivery per key). With ``columns``, only those
    are carried through the merge, so the shuffle moves just what the job
    reads; rows tying on key and arrival time are identical, so the values
    kept do not depend on the projection."""
    raw = raw_accidents(spark, tables_dir)
    if columns is not None:
        keep = ["accident_index", "received_at"] + [c for c in columns if c not in ("accident_index", "received_at")]
        raw = raw.select(*keep)
    return current_records(raw)


# DuckDB fragments over the table ``accidents``: typed delivered rows, and
# the current record (latest delivery) per accident key.
RAW_SQL = """raw AS (
  SELECT * REPLACE (
    CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS date,
    CASE WHEN isnan(location_easting_osgr) THEN NULL ELSE location_easting_osgr END AS location_easting_osgr,
    CASE WHEN isnan(location_northing_osgr) THEN NULL ELSE location_northing_osgr END AS location_northing_osgr,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude)
  FROM accidents)"""

CURRENT_SQL = RAW_SQL + """,
cur AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY accident_index ORDER BY received_at DESC) = 1)"""
