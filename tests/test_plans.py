"""Physical plans: accident rows are never evaluated in Python, scans read
only the columns a job needs, and merges aggregate map-side."""

from spruce.jobs import dashboard, explore, features
from spruce.jobs.stages import clean_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_over_accident_rows(spark, tiny_dir):
    for df in (clean_table(spark, tiny_dir), features.encode_features(spark, tiny_dir), dashboard.dashboard_datasets_task(spark, tiny_dir)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_exploration_scans_read_only_needed_columns(spark, tiny_dir):
    df = explore.date_parts(spark, tiny_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    scans = [line for line in df._jdf.queryExecution().toString().splitlines() if "ReadSchema" in line]
    assert scans and all("police_force" not in s for s in scans)
