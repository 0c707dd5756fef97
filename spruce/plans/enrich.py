"""Area enrichment: joining small-area indicators onto the feature table.

The area tables are dimensions with one row per census area, a number fixed
by geography rather than by the accident volume, so the translated rank
table is broadcast (after a size check) and the feature table is never
shuffled. Binning and scaling happen after the join, so their ranges cover
matched areas only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spruce.operators.binning import equal_width_bin, labelled, min_max_scaled, range_of
from spruce.operators.encode import lookup_frame
from spruce.operators.relational import semi_join, translate_key
from spruce.operators.small import checked_broadcast
from spruce.sources.areas import lookup_slice

AREA_COLUMN = "lsoa_of_accident_location"
# Education bands, most deprived first (rank 1 is the most deprived area).
EDUCATION_LEVELS = ["Highly Deprived", "Deprived", "Educated", "Highly Educated"]
EDUCATION_CODES = {"Highly Deprived": 1, "Deprived": 2, "Educated": 3, "Highly Educated": 4}
# Mood-and-anxiety bands, lowest indicator first (a higher indicator is worse).
MOOD_LEVELS = ["Very Content", "Content", "Deprived", "Very Deprived"]


def translate_area_keys(ranks: DataFrame, lookup: DataFrame, code_col: str = "lsoacode") -> DataFrame:
    """Rank rows whose area code has a code in the lookup, re-keyed by that
    code (the encoded ``lsoa_of_accident_location``)."""
    area_codes = lookup_slice(lookup, AREA_COLUMN)
    kept = semi_join(ranks, area_codes, code_col, "Value")
    return translate_key(kept, code_col, area_codes, "Value", "Encoding", AREA_COLUMN)


def join_area(features: DataFrame, translated: DataFrame) -> DataFrame:
    """Inner join of features to translated area rows on the encoded area."""
    return features.join(checked_broadcast(translated), AREA_COLUMN, "inner")


def education_columns(joined: DataFrame, rank: str = "edust_rank") -> tuple[F.Column, F.Column, F.Column]:
    """``(level code 1..4, level label, scaled score)`` fitted on the joined rows."""
    lo, hi = range_of(joined, rank)
    band = equal_width_bin(F.col(rank), lo, hi, 4)
    return (band + 1).cast("int"), labelled(band, EDUCATION_LEVELS), min_max_scaled(F.col(rank), lo, hi)


def enrich_education(features: DataFrame, lookup: DataFrame, ranks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of accidents whose area has an education rank, with
    ``Education_Deprivation_Score`` (rank scaled to 0..1) and
    ``Education_level`` (code 1..4); and the lookup extended with the level
    codes."""
    joined = join_area(features, translate_area_keys(ranks, lookup))
    code, _, score = education_columns(joined)
    enriched = joined.select(
        *[F.col(f"`{c}`") for c in features.columns],
        score.alias("Education_Deprivation_Score"),
        code.alias("Education_level"),
    )
    extended = lookup.unionByName(lookup_frame(lookup.sparkSession, [("Education_level", k, v) for k, v in EDUCATION_CODES.items()]))
    return enriched, extended


def joined_education(features: DataFrame, lookup: DataFrame, ranks: DataFrame) -> DataFrame:
    """The joined rows before scaling, with the raw rank and its band label."""
    joined = join_area(features, translate_area_keys(ranks, lookup))
    _, label, _ = education_columns(joined)
    return joined.withColumn("Education_level", label)


def enrich_mood(features: DataFrame, lookup: DataFrame, mood: DataFrame) -> DataFrame:
    """Features of accidents whose area has a mood row, with the indicator
    banded into four equal-width ``Mood_categories`` over the joined rows
    (a null indicator gives a null category)."""
    indicator = mood.select(
        F.col("lower_super_output_area").alias("lsoacode"),
        F.col("mood_anxiety_indicator"),
    )
    joined = join_area(features, translate_area_keys(indicator, lookup))
    lo, hi = range_of(joined, "mood_anxiety_indicator")
    band = equal_width_bin(F.col("mood_anxiety_indicator"), lo, hi, 4)
    return joined.withColumn("Mood_categories", labelled(band, MOOD_LEVELS))
