"""Laws of the feature, enrichment and dashboard jobs, checked on the
smallest tables."""

import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from spruce.jobs import areas, cleaning, dashboard, features
from spruce.plans.encode import WEEK_COLUMN
from spruce.session import checkpoint_dir


@pytest.fixture(scope="module")
def clean(spark, tiny_dir):
    return cleaning.clean_accidents(spark, tiny_dir).cache()


def test_lookup_has_no_repeats(spark, tiny_dir):
    lookup = features.build_lookup_table(spark, tiny_dir)
    assert lookup.where(F.col("Value").isNull()).count() == 0
    n = lookup.count()
    assert lookup.select("column_name", "Value").distinct().count() == n
    assert lookup.select("column_name", "Encoding").distinct().count() == n
    assert lookup.where(F.col("column_name") == "speed_limit").where(~F.col("Value").rlike("^[0-9]+$")).count() == 0


def test_decoding_features_restores_clean_labels(spark, tiny_dir, clean):
    decoded = features.label_decode_features(spark, tiny_dir)
    expected = clean.select(
        "accident_index", "accident_severity", F.col("speed_limit").cast("string").alias("speed_limit"), "local_authority_ons_district"
    )
    assert decoded.exceptAll(expected).count() == 0 and expected.exceptAll(decoded).count() == 0


def test_one_hot_decode_restores_labels(spark, tiny_dir, clean):
    decoded = features.one_hot_decode_weather(spark, tiny_dir)
    joined = decoded.alias("d").join(clean.alias("c"), "accident_index")
    bad_weather = joined.where(F.col("c.weather_conditions").isNotNull() & (F.col("c.weather_conditions") != F.col("d.weather_conditions")))
    bad_day = joined.where(F.col("c.day_of_week").isNotNull() & (F.col("c.day_of_week") != F.col("d.day_of_week")))
    assert bad_weather.count() == 0 and bad_day.count() == 0


def test_weekend_flag_matches_indicators(spark, tiny_dir):
    feats = features.encode_features(spark, tiny_dir)
    flags = features.flag_weekend(spark, tiny_dir)
    both = feats.join(flags.withColumnRenamed("is_Weekend", "w"), "accident_index")
    indicator = F.greatest(F.col("day_of_week_Saturday"), F.col("day_of_week_Sunday"))
    assert both.where(F.col("w") != indicator).count() == 0
    assert both.where(F.col("w") != F.col("is_Weekend")).count() == 0


def test_week_lookup_and_key_split(spark, tiny_dir):
    weeks = features.week_lookup(spark, tiny_dir)
    assert weeks.where(F.col("column_name") != WEEK_COLUMN).count() == 0
    assert weeks.where(~F.col("Value").rlike(r"^\d{4}-\d{2}-\d{2} - \d{4}-\d{2}-\d{2}$")).count() == 0
    split = features.split_accident_key(spark, tiny_dir)
    assert split.where(F.concat("accident_year", "accident_reference") != F.col("accident_index")).count() == 0


def test_road_numbers(spark, tiny_dir):
    nums = features.road_numbers_to_int(spark, tiny_dir)
    assert dict(nums.dtypes)["first_road_number"] == "int"
    assert nums.where(F.col("second_road_number").isNull()).count() == 0


def test_lookup_slice_reads_back_the_area_codes(spark, tiny_dir):
    sl = features.lookup_slice(spark, tiny_dir)
    lookup = features.build_lookup_table(spark, tiny_dir).where(F.col("column_name") == "lsoa_of_accident_location").drop("column_name")
    assert sl.exceptAll(lookup).count() == 0 and lookup.exceptAll(sl).count() == 0


def test_area_coverage_laws(spark, tiny_dir, clean):
    cov = areas.area_join_coverage(spark, tiny_dir).first()
    unmatched = areas.unmatched_area_codes(spark, tiny_dir)
    assert cov["unmatched_codes"] == unmatched.count()
    assert cov["rows"] == clean.count() and cov["rows"] - cov["rows_kept"] == cov["rows_lost"]
    enriched = areas.enrich_education(spark, tiny_dir)
    assert enriched.count() == cov["rows_kept"]


def test_read_area_ranks_matches_sql(spark, tiny_dir):
    assert_matches(areas.read_area_ranks(spark, tiny_dir), tiny_dir, areas.READ_AREA_RANKS_SQL)
    assert_matches(areas.describe_area_ranks(spark, tiny_dir), tiny_dir, areas.DESCRIBE_AREA_RANKS_SQL)


def test_scaling_and_bands(spark, tiny_dir):
    scaled = areas.min_max_scale_education(spark, tiny_dir)
    lo, hi = scaled.agg(F.min("Education_Deprivation_Score"), F.max("Education_Deprivation_Score")).first()
    assert lo == 0.0 and hi == 1.0
    bands = areas.education_equal_width_bins(spark, tiny_dir)
    order = bands.groupBy("Education_level").agg(F.min("edust_rank").alias("a"), F.max("edust_rank").alias("b")).collect()
    levels = ["Highly Deprived", "Deprived", "Educated", "Highly Educated"]
    ranges = sorted((levels.index(r["Education_level"]), r["a"], r["b"]) for r in order)
    for (_, _, b1), (_, a2, _) in zip(ranges, ranges[1:]):
        assert b1 < a2


def test_indicator_analyses_sum_to_100(spark, tiny_dir):
    for job, group in ((areas.education_indicator_analysis, "Education_level"), (areas.mood_indicator_analysis, "Mood_categories")):
        out = job(spark, tiny_dir)
        for r in out.groupBy(group).agg(F.sum("percent").alias("p")).collect():
            assert r["p"] == pytest.approx(100.0)
    ci = areas.casualties_mean_by_education(spark, tiny_dir)
    assert ci.where(F.col("ci_low") > F.col("mean")).count() == 0


def test_mood_bands_split_the_range_evenly(spark, tiny_dir):
    found = areas.enrich_mood(spark, tiny_dir).select("mood_anxiety_indicator", "Mood_categories").toPandas()
    unknown = found.mood_anxiety_indicator.isna()
    assert found.Mood_categories[unknown].isna().all()
    found = found[~unknown]
    x = found.mood_anxiety_indicator.astype(float)
    edges = np.linspace(x.min(), x.max(), 5)[1:-1]
    near = np.abs(x.to_numpy()[:, None] - edges).min(1) < 1e-9  # an edge itself may round to either side
    levels = np.array(["Very Content", "Content", "Deprived", "Very Deprived"])
    wrong = found[(levels[np.digitize(x, edges)] != found.Mood_categories) & ~near]
    assert wrong.empty and found.Mood_categories.nunique() > 1


def test_correlation_is_symmetric(spark, tiny_dir):
    corr = {(r[0], r[1]): r[2] for r in areas.correlation_matrix(spark, tiny_dir).collect()}
    assert len(corr) == 64
    for (a, b), v in corr.items():
        assert v == corr[(b, a)]


def test_dashboard_counts_sum_to_enriched_rows(spark, tiny_dir):
    n = areas.enrich_education(spark, tiny_dir).count()
    assert dashboard.accidents_by_weekday(spark, tiny_dir).agg(F.sum("accidents")).first()[0] == n
    assert dashboard.accidents_by_weather(spark, tiny_dir).agg(F.sum("accidents")).first()[0] == n
    top = dashboard.top_ten_districts(spark, tiny_dir)
    assert top.count() <= 10
    long = dashboard.dashboard_datasets_task(spark, tiny_dir)
    assert set(r[0] for r in long.select("report").distinct().collect()) == {"month", "weekday", "weather", "district", "fatal_share"}


def test_dashboard_counts_write_no_wide_copies(spark, tiny_dir):
    def written():
        return set(glob.glob(f"{checkpoint_dir(spark)}/*/*"))

    before = written()
    dashboard.accidents_by_month(spark, tiny_dir).collect()
    assert not {os.path.basename(p) for p in written() - before} & {"clean", "features", "enriched"}
