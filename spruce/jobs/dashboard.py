"""The dashboard datasets over the enriched table, one job per chart and one
for all five in a long table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spruce.jobs.stages import enriched_and_lookup
from spruce.plans import report


def accidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched accidents per calendar month."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return report.by_month(enriched)


def accidents_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched accidents per day of week, decoded from the indicators."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return report.by_weekday(enriched)


def accidents_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched accidents per weather condition, decoded from the indicators."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return report.by_weather(enriched)


def top_ten_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten districts with the most enriched accidents."""
    enriched, lookup = enriched_and_lookup(spark, tables_dir)
    return report.top_districts(report.decode(enriched, lookup, ["local_authority_ons_district"]))


def fatal_share_by_speed_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentage of fatal accidents per speed limit."""
    enriched, lookup = enriched_and_lookup(spark, tables_dir)
    return report.fatal_share(report.decode(enriched, lookup, ["accident_severity", "speed_limit"]))


def dashboard_datasets_task(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five dashboard datasets in one long (report, label, value) table."""
    enriched, lookup = enriched_and_lookup(spark, tables_dir)
    return report.dashboard_datasets(enriched, lookup)
