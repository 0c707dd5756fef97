"""Streaming jobs run to completion over the feed folder: every file present
is processed (``availableNow``), then the result is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spruce.session import scratch_path
from spruce.sources.accidents import table_path
from spruce.streaming import ingest, monthly


def stream_ingest_accidents(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ingest the feed exactly once into a month-partitioned table."""
    base = work_dir or scratch_path(spark, "stream_ingest")
    query = ingest.start_ingest(spark, table_path(tables_dir, "accidents"), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{base}/table")


STREAM_INGEST_ACCIDENTS_SQL = """SELECT DISTINCT * REPLACE (
    CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS date,
    CASE WHEN isnan(location_easting_osgr) THEN NULL ELSE location_easting_osgr END AS location_easting_osgr,
    CASE WHEN isnan(location_northing_osgr) THEN NULL ELSE location_northing_osgr END AS location_northing_osgr,
    CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
    CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude)
FROM accidents"""


def streaming_monthly_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Accidents per month, kept current while the feed streams in."""
    base = work_dir or scratch_path(spark, "stream_monthly")
    query = monthly.start_monthly_counts(spark, table_path(tables_dir, "accidents"), base)
    query.awaitTermination()
    return monthly.current_counts(spark, base)


STREAMING_MONTHLY_COUNTS_SQL = """WITH latest AS (
  SELECT accident_index, arg_max(CAST(try_strptime(date, '%d/%m/%Y') AS DATE), received_at) AS d
  FROM accidents GROUP BY accident_index)
SELECT CAST(month(d) AS INTEGER) AS month, count(*) AS accidents FROM latest WHERE d IS NOT NULL GROUP BY month(d)"""
