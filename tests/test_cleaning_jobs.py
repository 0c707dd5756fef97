import pytest
from pyspark.sql import functions as F

from oracle import assert_matches
from spruce.jobs import cleaning

CASES = [
    (cleaning.impute_road_type_mode, cleaning.IMPUTE_ROAD_TYPE_MODE_SQL),
    (cleaning.impute_weather_mode, cleaning.IMPUTE_WEATHER_MODE_SQL),
    (cleaning.impute_surface_mode, cleaning.IMPUTE_SURFACE_MODE_SQL),
    (cleaning.location_quantile_bins, cleaning.LOCATION_QUANTILE_BINS_SQL),
    (cleaning.impute_lsoa_grid_mode, cleaning.IMPUTE_LSOA_GRID_MODE_SQL),
    (cleaning.impute_highway_by_force, cleaning.IMPUTE_HIGHWAY_BY_FORCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_hot_deck_follows_donor_shares(spark, small_dir):
    from spruce.plans import clean as recipe

    cur = cleaning._current(spark, small_dir)
    before = recipe.impute(cur, until="light_conditions")
    missing = before.where(
        F.col("light_conditions").isNull() | (F.col("light_conditions") == recipe.LIGHT_UNKNOWN)
    ).select("accident_index")
    donors = before.where(
        (F.col("light_conditions") != "Daylight") & (F.col("light_conditions") != recipe.LIGHT_UNKNOWN)
    )
    for c in before.columns:
        donors = donors.where(F.col(c).isNotNull())
    shares = {r[0]: r[1] for r in donors.groupBy("light_conditions").count().collect()}
    total = sum(shares.values())
    filled = cleaning.impute_light_hot_deck(spark, small_dir).join(missing, "accident_index")
    got = {r[0]: r[1] for r in filled.groupBy("light_conditions").count().collect()}
    n = sum(got.values())
    assert n > 0 and set(got) <= set(shares)
    for v, c in shares.items():
        p = c / total
        se = (p * (1 - p) / n) ** 0.5
        assert abs(got.get(v, 0) / n - p) <= 4 * se + 1e-12, (v, got.get(v, 0) / n, p)


def test_hot_deck_is_repeatable(spark, small_dir):
    a = cleaning.impute_light_hot_deck(spark, small_dir)
    b = cleaning.impute_light_hot_deck(spark, small_dir)
    assert a.exceptAll(b).count() == 0


def test_trunk_model_law_and_fill(spark, small_dir):
    terms = {r["term"]: r["coefficient"] for r in cleaning.trunk_flag_model(spark, small_dir).collect()}
    speed = terms["speed_limit"]
    single = terms.get("road_type_Single carriageway", 0.0)
    # ordinal 5 on a dual carriageway (the baseline level) versus ordinal 1 on a single carriageway
    assert terms["intercept"] + 5 * speed > terms["intercept"] + 1 * speed + single
    flags = cleaning.impute_trunk_flag_logistic(spark, small_dir)
    given = cleaning._current(spark, small_dir).select("accident_index", F.col("trunk_road_flag").alias("given"))
    counts = {(r.given, r.trunk_road_flag): r["count"] for r in given.join(flags, "accident_index").groupBy("given", "trunk_road_flag").count().collect()}
    known = {"Trunk (Roads managed by Highways England)", "Non-trunk"}
    missing = "Data missing or out of range"
    assert all(a == b for a, b in counts if a in known)
    assert sum(n for (a, b), n in counts.items() if a == missing and b in known) > 0 == counts.get((missing, missing), 0)


def test_duplicate_laws(spark, small_dir):
    found = cleaning.find_duplicate_accidents(spark, small_dir)
    kept = cleaning.drop_duplicate_accidents(spark, small_dir)
    removed = found.where(~F.col("is_first")).count()
    imputed = cleaning._before_dedup(spark, small_dir)
    assert imputed.count() - kept.count() == removed
    assert kept.agg(F.sum("copies")).first()[0] == imputed.count()


def test_outlier_passes_drop_at_most_one_percent(spark, small_dir):
    report = {r["check"]: r for r in cleaning.clean_quality_report(spark, small_dir).collect()}
    for check in ("rows_casualty_filter", "rows_vehicle_filter"):
        r = report[check]
        assert (r["before"] - r["after"]) * 100 <= r["before"]
    assert report["missing_second_road_number"]["after"] == 0
    for c, r in report.items():
        if c.startswith("missing_"):
            assert r["after"] <= r["before"], c


def test_clean_table_has_one_row_per_key(spark, small_dir):
    clean = cleaning.clean_accidents(spark, small_dir)
    assert clean.count() == clean.select("accident_index").distinct().count()
    assert "accident_year" not in clean.columns and "received_at" in clean.columns


def test_combined_fits_equal_step_by_step_fits(spark, odd_dir):
    from spruce.plans import clean as recipe

    cur = cleaning._current(spark, odd_dir)
    together = recipe.impute(cur)
    one_by_one = cur
    for step in recipe.IMPUTE_STEPS:
        one_by_one = recipe.apply_step(one_by_one, step)
    assert together.exceptAll(one_by_one).count() == 0 and one_by_one.exceptAll(together).count() == 0
