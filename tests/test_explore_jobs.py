import pytest

from oracle import assert_matches
from spruce.jobs import explore

CASES = [
    (explore.date_parts, explore.DATE_PARTS_SQL),
    (explore.time_parts, explore.TIME_PARTS_SQL),
    (explore.flag_dark_and_raining, explore.FLAG_DARK_AND_RAINING_SQL),
    (explore.sentinel_to_null, explore.SENTINEL_TO_NULL_SQL),
    (explore.impute_second_road_number, explore.IMPUTE_SECOND_ROAD_NUMBER_SQL),
    (explore.label_encode_severity, explore.LABEL_ENCODE_SEVERITY_SQL),
    (explore.label_encode_police_force, explore.LABEL_ENCODE_POLICE_FORCE_SQL),
    (explore.one_hot_day_of_week, explore.ONE_HOT_DAY_OF_WEEK_SQL),
    (explore.severity_value_counts, explore.SEVERITY_VALUE_COUNTS_SQL),
    (explore.severity_share_by_light, explore.SEVERITY_SHARE_BY_LIGHT_SQL),
    (explore.hour_severity_crosstab, explore.HOUR_SEVERITY_CROSSTAB_SQL),
    (explore.missing_rate_by_group, explore.MISSING_RATE_BY_GROUP_SQL),
    (explore.missing_counts_by_group, explore.MISSING_COUNTS_BY_GROUP_SQL),
    (explore.missingness_contrast, explore.MISSINGNESS_CONTRAST_SQL),
    (explore.largest_accidents, explore.LARGEST_ACCIDENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)
