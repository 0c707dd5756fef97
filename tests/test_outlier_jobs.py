"""The jobs on extreme casualty and vehicle counts, compared with NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spruce.jobs import cleaning
from spruce.session import materialize

CASUALTIES, VEHICLES = "number_of_casualties", "number_of_vehicles"


@pytest.fixture(scope="module")
def before(spark, tiny_dir):
    """Rows that reach the outlier step, and two copies of them without counts."""
    rows = cleaning._before_outliers(spark, tiny_dir)
    unknown = rows.limit(2).withColumns({CASUALTIES: F.lit(None).cast("int"), "accident_index": F.concat("accident_index", F.lit("-unknown"))})
    return materialize(rows.unionByName(unknown), "before")


@pytest.fixture()
def counts(before, monkeypatch):
    monkeypatch.setattr(cleaning, "_before_outliers", lambda *_: before)
    table = before.select("accident_index", CASUALTIES, VEHICLES).toPandas().set_index("accident_index").astype(float)
    assert table[CASUALTIES].isna().sum() == 2 and len(table) > 100
    return table


def z(values):
    return (values - values.mean()).abs() / values.std(ddof=0)


def test_zscores(spark, counts):
    found = cleaning.zscore_counts(spark, "").toPandas().set_index("accident_index").loc[counts.index]
    assert np.allclose(found.z_casualties, z(counts[CASUALTIES]), equal_nan=True)
    assert np.allclose(found.z_vehicles, z(counts[VEHICLES]), equal_nan=True)


def test_adaptive_filter(spark, counts):
    left, cutoffs = counts, []
    for column in (CASUALTIES, VEHICLES):
        scores = z(left[column])
        cutoffs.append(next(k for k in range(1, 10) if (scores >= k).sum() * 100 <= scores.count()))
        left = left[~(scores >= cutoffs[-1])]
    found = cleaning.adaptive_outlier_filter(spark, "").collect()
    assert {r.accident_index for r in found} == set(left.index) and len(found) == len(left) < len(counts)
    assert {(r.casualty_cutoff, r.vehicle_cutoff) for r in found} == {tuple(cutoffs)}


def test_rows_beyond_fixed_cutoffs(spark, counts):
    want = {}
    for column, cutoff in ((CASUALTIES, 5), (VEHICLES, 3)):
        extreme = counts[column][z(counts[column]) >= cutoff]
        want |= {(column, int(v)): n for v, n in extreme.value_counts().items()}
    assert want and {(r["column"], r["value"]): r["rows"] for r in cleaning.outlier_rows_fixed_cutoffs(spark, "").collect()} == want


def test_skewness(spark, counts):
    found = {r.column_name: r for r in cleaning.skewness_counts(spark, "").collect()}
    for column in counts:
        assert found[column].n == counts[column].count() and found[column].skewness == pytest.approx(counts[column].skew())


def test_box_stats(spark, counts):
    found = {r.column_name: r for r in cleaning.box_stats(spark, "").collect()}
    for column in counts:
        x = counts[column].dropna()
        q1, median, q3 = np.percentile(x, [25, 50, 75])
        inside = x[(x >= q1 - 1.5 * (q3 - q1)) & (x <= q3 + 1.5 * (q3 - q1))]
        assert tuple(found[column])[1:] == (q1, median, q3, q3 - q1, inside.min(), inside.max(), len(x) - len(inside))


def test_histogram(spark, counts):
    x = counts[CASUALTIES].dropna()
    q1, q3 = np.percentile(x, [25, 75])
    bins = math.ceil((x.max() - x.min()) / (2 * (q3 - q1) * len(x) ** (-1 / 3))) if q3 > q1 else math.isqrt(len(x))
    expected, edges = np.histogram(x, max(1, min(50, bins)))
    found = cleaning.histogram_counts(spark, "").orderBy("bin").toPandas()
    assert found["count"].tolist() == expected.tolist() and np.allclose(found.bin_start, edges[:-1]) and np.allclose(found.bin_end, edges[1:])
    assert np.allclose(found.density, expected / len(x) / np.diff(edges))


def test_kernel_density(spark, counts):
    x = counts[CASUALTIES].dropna().to_numpy()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min() - 3 * h, x.max() + 3 * h, 200)
    found = cleaning.kernel_density(spark, "").orderBy("point").toPandas()
    expected = np.exp(-((grid[:, None] - x) ** 2) / (2 * h * h)).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert np.allclose(found.x, grid) and np.allclose(found.density, expected)


def test_outlier_factor_has_a_score_for_every_row_with_counts(spark, counts):
    found = cleaning.local_outlier_factor(spark, "").toPandas().set_index("accident_index")
    known = counts.dropna()
    assert set(found.index) == set(known.index) and len(found) == len(known)
    assert found.score.notna().all() and (found.is_outlier == (found.score > 1.5)).all()
    assert (found.join(known).groupby([CASUALTIES, VEHICLES]).score.nunique() == 1).all()
