"""Jobs that join small-area indicators: the rank tables, key translation,
join coverage, the enriched table and the analyses built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spruce.jobs.common import table
from spruce.jobs.stages import clean_table, enriched_and_lookup, features_and_lookup, ranks
from spruce.operators import profile
from spruce.operators.encode import label_decode
from spruce.operators.relational import except_keys, join_coverage
from spruce.operators.stats import correlation_matrix as _correlation_matrix
from spruce.plans import enrich
from spruce.session import materialize

# Area statistics profiled before joining: (table, column).
AREA_STATISTICS = [
    ("lsoa_england", "edust_score"),
    ("lsoa_england", "edust_rank"),
    ("lsoa_england", "imd_score"),
    ("lsoa_wales", "education"),
    ("lsoa_mood", "mood_anxiety_indicator"),
]

CORRELATED_COLUMNS = [
    "number_of_vehicles",
    "number_of_casualties",
    "accident_severity",
    "speed_limit",
    "is_Urban",
    "Hour",
    "Education_Deprivation_Score",
    "Education_level",
]


def read_area_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English and Welsh education ranks stacked as (lsoacode, edust_rank)."""
    return ranks(spark, tables_dir)


READ_AREA_RANKS_SQL = """SELECT lsoacode, edust_rank FROM lsoa_england
UNION ALL
SELECT local_area_2011_lsoa AS lsoacode, education AS edust_rank FROM lsoa_wales"""


def describe_area_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the area scores and ranks, per table and column."""
    parts = []
    for name in sorted({t for t, _ in AREA_STATISTICS}):
        cols = [c for t, c in AREA_STATISTICS if t == name]
        d = profile.describe(table(spark, tables_dir, name), cols)
        parts.append(d.select(F.lit(name).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DESCRIBE_AREA_RANKS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS q25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS q50, quantile_cont({c}, 0.75)::DOUBLE AS q75, max({c})::DOUBLE AS max FROM {t}"
    for t, c in AREA_STATISTICS
)


def translate_area_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area ranks re-keyed by the encoded accident area code."""
    _, lookup = features_and_lookup(spark, tables_dir)
    return enrich.translate_area_keys(ranks(spark, tables_dir), lookup)


def area_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well cleaned accident area codes match the rank tables."""
    return join_coverage(clean_table(spark, tables_dir), "lsoa_of_accident_location", ranks(spark, tables_dir), "lsoacode")


def unmatched_area_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident area codes found in no rank table, with their accidents."""
    clean = materialize(clean_table(spark, tables_dir).select("lsoa_of_accident_location"), "clean_codes")
    missing = except_keys(clean, "lsoa_of_accident_location", ranks(spark, tables_dir), "lsoacode")
    counts = clean.groupBy("lsoa_of_accident_location").agg(F.count(F.lit(1)).alias("accidents"))
    return counts.join(missing.withColumnRenamed("key", "lsoa_of_accident_location"), "lsoa_of_accident_location", "left_semi")


def enrich_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table: features of accidents whose area has a rank, with
    the scaled education score and the education level code."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return enriched


def enriched_lookup_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup table extended with the education-level codes."""
    _, extended = enriched_and_lookup(spark, tables_dir)
    return extended


def _joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    features, lookup = features_and_lookup(spark, tables_dir)
    return enrich.joined_education(features, lookup, ranks(spark, tables_dir))


def education_equal_width_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each joined accident's raw rank and its equal-width education band."""
    return _joined(spark, tables_dir).select("accident_index", "edust_rank", "Education_level")


def min_max_scale_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The education rank of each joined accident scaled to 0..1."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return enriched.select("accident_index", "Education_Deprivation_Score")


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    enriched, extended = enriched_and_lookup(spark, tables_dir)
    out = label_decode(enriched.select("accident_index", "Education_level", "accident_severity", "number_of_casualties"), "Education_level", extended)
    return label_decode(out, "accident_severity", extended)


def casualties_mean_by_education(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean casualties per education level with a 95 percent interval."""
    return profile.group_mean_interval(_decoded(spark, tables_dir), "Education_level", "number_of_casualties")


def _indicator_analysis(df: DataFrame, group: str) -> DataFrame:
    shares = profile.group_percentages(df, group, "accident_severity")
    means = df.where(F.col(group).isNotNull()).groupBy(group).agg(F.avg("number_of_casualties").alias("mean_casualties"))
    return shares.join(means, group).select(group, "accident_severity", "percent", "mean_casualties")


def education_indicator_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity shares and mean casualties per education level."""
    return _indicator_analysis(_decoded(spark, tables_dir), "Education_level")


def enrich_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of accidents whose area has a mood indicator, with its category."""
    features, lookup = features_and_lookup(spark, tables_dir)
    return enrich.enrich_mood(features, lookup, table(spark, tables_dir, "lsoa_mood"))


def mood_indicator_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity shares and mean casualties per mood-and-anxiety category."""
    features, lookup = features_and_lookup(spark, tables_dir)
    mood = enrich.enrich_mood(features, lookup, table(spark, tables_dir, "lsoa_mood")).filter("Mood_categories is not null")
    decoded = label_decode(mood.select("Mood_categories", "accident_severity", "number_of_casualties"), "accident_severity", lookup)
    return _indicator_analysis(decoded, "Mood_categories")


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the enriched numeric columns."""
    enriched, _ = enriched_and_lookup(spark, tables_dir)
    return _correlation_matrix(enriched, CORRELATED_COLUMNS)
