"""The pipeline stages a job builds on. What follows the cleaning recipe's own
written stages only projects, filters and looks up, so it is not written again:
each job then computes just the columns it reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spruce.jobs.common import raw_accidents, table
from spruce.plans import clean as clean_recipe
from spruce.plans.encode import encode_features
from spruce.plans.enrich import enrich_education
from spruce.session import materialize
from spruce.sources.areas import area_ranks


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_recipe.clean_accidents(raw_accidents(spark, tables_dir)).clean


def features_and_lookup(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features, lookup = encode_features(clean_table(spark, tables_dir))
    return features, materialize(lookup, "lookup")


def ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return area_ranks(table(spark, tables_dir, "lsoa_england"), table(spark, tables_dir, "lsoa_wales"))


def enriched_and_lookup(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features, lookup = features_and_lookup(spark, tables_dir)
    return enrich_education(features, lookup, ranks(spark, tables_dir))
