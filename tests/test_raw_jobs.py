import pytest

from oracle import assert_matches
from spruce.jobs import raw

CASES = [
    (raw.read_raw_accidents, raw.READ_RAW_ACCIDENTS_SQL),
    (raw.upsert_latest_accidents, raw.UPSERT_LATEST_ACCIDENTS_SQL),
    (raw.validate_raw_accidents, raw.VALIDATE_RAW_ACCIDENTS_SQL),
    (raw.table_profile, raw.TABLE_PROFILE_SQL),
    (raw.null_profile, raw.NULL_PROFILE_SQL),
    (raw.distinct_values, raw.DISTINCT_VALUES_SQL),
    (raw.distinct_counts, raw.DISTINCT_COUNTS_SQL),
    (raw.describe_numeric, raw.DESCRIBE_NUMERIC_SQL),
    (raw.late_arrival_summary, raw.LATE_ARRIVAL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_matches(job(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), odd_dir, sql)


def test_approx_distinct_within_five_percent(spark, small_dir):
    exact = {r[0]: r[1] for r in raw.distinct_counts(spark, small_dir).collect()}
    approx = {r[0]: r[1] for r in raw.approx_distinct_counts(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n, (c, n, approx[c])


def test_approx_describe_ranks_close(spark, small_dir):
    exact = {r["column_name"]: r for r in raw.describe_numeric(spark, small_dir).collect()}
    approx = {r["column_name"]: r for r in raw.approx_describe_numeric(spark, small_dir).collect()}
    for c, e in exact.items():
        a = approx[c]
        for k in ("count", "mean", "min", "max"):
            assert a[k] == pytest.approx(e[k]) if e[k] is not None else a[k] is None
    feed = raw.read_raw_accidents(spark, small_dir).select(*exact).toPandas().astype(float)
    for c in exact:
        x = feed[c].dropna()
        for k, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)) if len(x) else ():
            value, rank = approx[c][k], share * (len(x) - 1)
            assert (x == value).any() and (x < value).sum() - 0.01 * len(x) <= rank <= (x <= value).sum() + 0.01 * len(x), (c, k)
