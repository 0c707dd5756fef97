"""Unit tests of the operators on small tables built here, with the edge
cases each operator must handle, and brute-force checks in NumPy."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spruce.functions.dates import parse_date, time_parts, week_number
from spruce.functions.stats import upper_regularized_gamma
from spruce.functions.text import number_text_to_int
from spruce.operators import binning, dedup, encode, impute, lof, outliers, quantiles, stats
from spruce.operators.lof import local_outlier_factor


def test_group_mode_ties_nulls_and_null_keys(spark):
    df = spark.createDataFrame(
        [(1, "g", "b"), (2, "g", "a"), (3, "g", None), (4, "h", None), (5, None, None), (6, "g", None)],
        "id int, grp string, v string",
    )
    out = {r["id"]: r["v"] for r in impute.impute_group_mode(df, "v", ["grp"]).collect()}
    assert out == {1: "b", 2: "a", 3: "a", 4: None, 5: None, 6: "a"}


def test_group_mode_with_many_groups_uses_join(spark):
    rows = [(i, f"g{i % 2999}", "x" if i % 2 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "id int, grp string, v string")
    out = impute.impute_group_mode(df, "v", ["grp"])
    assert out.where(F.col("v").isNull()).count() == 0


def test_hot_deck_shares_and_no_donors(spark):
    rows = [(i, "A" if i % 4 else "B", "donor") for i in range(400)] + [(1000 + i, None, f"m{i}") for i in range(4000)]
    df = spark.createDataFrame(rows, "id int, v string, tag string")
    out = impute.impute_hot_deck(df, "v", F.lit(True), ["id", "tag"], seed=7)
    filled = out.where(F.col("id") >= 1000)
    shares = {r[0]: r[1] for r in filled.groupBy("v").count().collect()}
    assert filled.where(F.col("v").isNull()).count() == 0
    assert abs(shares["A"] / 4000 - 0.75) < 4 * math.sqrt(0.75 * 0.25 / 4000)
    none = impute.impute_hot_deck(df, "v", F.col("v") == "Z", ["id", "tag"])
    assert none.where(F.col("v").isNull()).count() == 4000
    again = impute.impute_hot_deck(df.repartition(5), "v", F.lit(True), ["id", "tag"], seed=7)
    assert out.exceptAll(again).count() == 0


def test_hot_deck_join_path_matches_array_path(spark):
    rows = [(i, f"v{i % 7}") for i in range(70)] + [(100 + i, None) for i in range(50)]
    df = spark.createDataFrame(rows, "id int, v string")
    counts = df.where(F.col("v").isNotNull()).groupBy("v").agg(F.count(F.lit(1)).alias("__n"))
    by_join = impute._hot_deck_by_join(df, "v", counts, ["id"], 3)
    by_array = impute.impute_hot_deck(df, "v", F.lit(True), ["id"], seed=3)
    assert sorted(by_join.collect()) == sorted(by_array.collect())


def test_drop_duplicates_keeps_smallest_key_with_nulls(spark):
    df = spark.createDataFrame(
        [("k2", "r2", 1, None), ("k1", "r1", 1, None), ("k3", "r3", 2, "x")], "key string, ref string, a int, b string"
    )
    out = dedup.drop_duplicates(df, "key", ["ref"], copies_col="copies")
    got = sorted((r["key"], r["ref"], r["copies"]) for r in out.collect())
    assert got == [("k1", "r1", 2), ("k3", "r3", 1)]
    again = dedup.drop_duplicates(out.drop("copies"), "key", ["ref"])
    assert again.count() == out.count()
    found = dedup.find_duplicates(df, "key", ["ref"]).collect()
    assert sorted((r["key"], r["copies"], r["is_first"]) for r in found) == [("k1", 2, True), ("k2", 2, False)]


def test_merge_latest_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 1, "b1")], "k string, t int, v string")
    batch = spark.createDataFrame([("a", 2, "new"), ("a", 0, "older"), ("c", 5, "c5")], "k string, t int, v string")
    once = dedup.merge_latest(target, batch, "k", "t")
    twice = dedup.merge_latest(once, batch, "k", "t")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["k"]: r["v"] for r in once.collect()} == {"a": "new", "b": "b1", "c": "c5"}


def test_adaptive_cutoff_edges(spark):
    df = spark.createDataFrame([(0,)] * 99 + [(100,)], "x int")
    out, k = outliers.adaptive_z_filter(df, "x", 1.0)
    assert k == 1 and out.count() == 99
    const = spark.createDataFrame([(5,)] * 10, "x int")
    out, k = outliers.adaptive_z_filter(const, "x", 1.0)
    assert k is None and out.count() == 10


def test_one_hot_and_decode(spark):
    df = spark.createDataFrame([(1, "Friday"), (2, "Monday"), (3, "Sunday"), (4, None)], "id int, day string")
    enc = encode.one_hot_encode(df, "day", drop_first=True)
    assert enc.columns == ["id", "day_Monday", "day_Sunday"]
    dec = enc.select("id", encode.one_hot_decode_expr(enc.columns, "day_", "Friday").alias("day"))
    assert {r["id"]: r["day"] for r in dec.collect()} == {1: "Friday", 2: "Monday", 3: "Sunday", 4: "Friday"}
    with pytest.raises(ValueError):
        encode.one_hot_columns("day", ["Monday"], drop="Friday")


def test_label_encodings_and_decode(spark):
    df = spark.createDataFrame([(1, 100), (2, 20), (3, 30), (4, None)], "id int, s int")
    coded, lookup = encode.label_encode_fitted(df, "s")
    assert {r["id"]: r["s"] for r in coded.collect()} == {1: 2, 2: 0, 3: 1, 4: None}
    assert sorted((r["Value"], r["Encoding"]) for r in lookup.collect()) == [("100", 2), ("20", 0), ("30", 1)]
    text = spark.createDataFrame([(1, "Slight"), (2, "slight"), (3, None)], "id int, sev string")
    mapped, rows = encode.label_encode_mapping(text, "sev", {"Slight": 1, "Serious": 2, "Fatal": 3})
    assert {r["id"]: r["sev"] for r in mapped.collect()} == {1: 1, 2: None, 3: None}
    codes = spark.createDataFrame([(1, 1), (2, 7), (3, None)], "id int, sev int")
    back = encode.label_decode(codes, "sev", rows)
    assert {r["id"]: r["sev"] for r in back.collect()} == {1: "Slight", 2: "7", 3: None}


def test_bins_and_scaling(spark):
    df = spark.createDataFrame([(0.0,), (25.0,), (50.0,), (75.0,), (100.0,)], "x double")
    lo, hi = binning.range_of(df, "x")
    got = [r[0] for r in df.select(binning.equal_width_bin(F.col("x"), lo, hi, 4)).collect()]
    assert got == [0, 0, 1, 2, 3]
    const = spark.createDataFrame([(5.0,), (5.0,), (None,)], "x double")
    lo, hi = binning.range_of(const, "x")
    assert [r[0] for r in const.select(binning.min_max_scaled(F.col("x"), lo, hi)).collect()] == [0.0, 0.0, None]
    assert [r[0] for r in const.select(binning.equal_width_bin(F.col("x"), lo, hi, 4)).collect()] == [0, 0, None]


def test_quantile_bins_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.round(rng.normal(size=500), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    edges = binning.quantile_edges(df, ["x"], 10)["x"]
    expected = sorted(set(np.quantile(vals, [i / 10 for i in range(1, 10)]).tolist()))
    assert np.allclose(edges, expected)


def test_exact_quantiles_of_several_columns(spark):
    """A value that a third of the rows share, nulls, an empty column, and many ranks."""
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=3000), rng.integers(0, 40, 3000).astype(float)
    x[::3] = 0.25
    rows = [(float(a), int(b) if b else None, None) for a, b in zip(x, y)]
    df = spark.createDataFrame(rows, "`a b` double, y int, none double").repartition(7)
    probs = [i / 100 for i in range(101)] + [0.3333, 0.99999]
    got = quantiles.exact_quantiles(df, ["a b", "y", "none"], probs)
    assert np.allclose(got["a b"], np.quantile(x, probs), rtol=1e-12)
    assert np.allclose(got["y"], np.quantile(y[y > 0], probs), rtol=1e-12)
    assert got["none"] == [None] * len(probs)
    assert quantiles.exact_quantiles(df.limit(0), ["y"], [0.5]) == {"y": [None]}


def test_date_and_text_functions(spark):
    df = spark.createDataFrame(
        [("01/01/2011", "7:05", "4.0"), ("02/01/2011", "17:42", "4"), ("31/12/2011", "bad", "x"), ("31/02/2011", None, "-1")],
        "d string, t string, n string",
    )
    h, m = time_parts("t")
    rows = df.select(week_number(parse_date("d")).alias("w"), h, m, number_text_to_int("n")).collect()
    assert [tuple(r) for r in rows] == [(0, 7, 5, 4), (1, 17, 42, 4), (52, None, None, None), (None, None, None, -1)]


def test_chi_square_with_yates(spark):
    rows = [("a", True)] * 10 + [("b", True)] * 20 + [("a", False)] * 30 + [("b", False)] * 15
    df = spark.createDataFrame(rows, "c string, f boolean")
    out = stats.missingness_chi_square(df, [("f", F.col("f"))], ["c"]).first()
    assert out["chi2"] == pytest.approx(6.752232, abs=1e-6)
    assert out["dof"] == 1
    assert out["p_value"] == pytest.approx(upper_regularized_gamma(0.5, out["chi2"] / 2), rel=1e-12)


def test_upper_gamma_against_integration():
    # chi-square survival with 4 degrees of freedom has the closed form exp(-x/2)(1 + x/2)
    for x in (0.5, 3.0, 9.0, 30.0):
        assert upper_regularized_gamma(2.0, x / 2) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-10)
    # one degree of freedom: erfc(sqrt(x/2))
    for x in (0.1, 2.0, 10.0):
        assert upper_regularized_gamma(0.5, x / 2) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-9)


def test_skewness_example_and_constant(spark):
    df = spark.createDataFrame([(v, 3) for v in [1, 1, 1, 1, 2, 2, 3, 9]], "a int, b int")
    got = {r["column_name"]: r["skewness"] for r in stats.skewness(df, ["a", "b"]).collect()}
    assert got["a"] == pytest.approx(2.455406, abs=1e-6)
    assert got["b"] == 0.0


def test_correlation_of_columns_with_gaps(spark):
    a, b, c = [1.0, 2.0, None, 4.0, 7.0], [2.0, None, 1.0, 3.0, 9.0], [5.0, 1.0, 2.0, None, 0.0]
    df = spark.createDataFrame(list(zip(a, b, c)), "a double, b double, c double")
    out = stats.correlation_matrix(df, ["a", "b", "c"])
    want = df.toPandas().corr()
    assert {(r[0], r[1]): pytest.approx(r[2]) for r in out.collect()} == {(x, y): want[x][y] for x in "abc" for y in "abc"}
    assert out._jdf.queryExecution().analyzed().toString().count("regr_sxy") == 1  # one short aggregate, whatever the number of pairs
    empty = stats.correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert len(empty) == 4 and all(r[2] is None for r in empty)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")] is None and got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])
    assert got[("a", "b")] == got[("b", "a")]


def test_box_histogram_density_against_numpy(spark):
    rng = np.random.default_rng(5)
    vals = rng.poisson(2, 400) + 1
    df = spark.createDataFrame([(int(v),) for v in vals], "x int")
    box = stats.box_stats(df, ["x"]).first()
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = vals[(vals >= q1 - 1.5 * iqr) & (vals <= q3 + 1.5 * iqr)]
    assert (box["q1"], box["median"], box["q3"]) == (q1, med, q3)
    assert box["lower_whisker"] == inside.min() and box["upper_whisker"] == inside.max()
    assert box["outliers"] == int(((vals < inside.min()) | (vals > inside.max())).sum())
    hist = sorted(stats.histogram(df, "x").collect())
    b = min(50, math.ceil((vals.max() - vals.min()) / (2 * iqr * len(vals) ** (-1 / 3))))
    counts, _ = np.histogram(vals, bins=b, range=(vals.min(), vals.max()))
    assert [r["count"] for r in hist] == counts.tolist()
    dens = sorted(stats.kernel_density(df, "x").collect())
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    grid = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    expect = np.exp(-((grid[:, None] - vals[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(vals) * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in dens], expect)


def _lof_brute(points: np.ndarray, k: int) -> np.ndarray:
    """Local outlier factor with every row a separate sample and exactly k
    neighbours, ties broken by (distance, x, y): the definition, written
    directly."""
    n = len(points)
    d = np.sqrt(((points[:, None, :] - points[None, :, :]) ** 2).sum(-1))
    neigh, kdist = [], np.zeros(n)
    for i in range(n):
        order = sorted((j for j in range(n) if j != i), key=lambda j: (d[i, j], points[j, 0], points[j, 1], j))[:k]
        neigh.append(order)
        kdist[i] = d[i, order[-1]]
    lrd = np.array([1.0 / (np.mean([max(kdist[j], d[i, j]) for j in neigh[i]]) + 1e-10) for i in range(n)])
    return np.array([np.mean(lrd[neigh[i]]) / lrd[i] for i in range(n)])


@pytest.mark.parametrize("hot_rows", [3, 1_000_000])
def test_lof_matches_brute_force(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(lof, "HOT_ROWS", hot_rows)
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.integers(1, 6, size=(150, 2)), rng.integers(1, 30, size=(20, 2))]).astype(float)
    rows = [(f"r{i}", float(x), float(y)) for i, (x, y) in enumerate(pts)] + [("n1", None, 1.0)]
    df = spark.createDataFrame(rows, "key string, x double, y double")
    got = {r["key"]: r["score"] for r in local_outlier_factor(df, "key", "x", "y", k=5).collect()}
    expect = _lof_brute(pts, 5)
    assert "n1" not in got and len(got) == len(pts)
    assert np.allclose([got[f"r{i}"] for i in range(len(pts))], expect, rtol=1e-6)


def test_logistic_fit_matches_mllib(spark):
    from spruce.operators import model

    rows = [(s, r, int(s >= 4 and r == 0) if (s * 7 + r * 3) % 5 else int(s < 2)) for s in range(6) for r in range(3) for _ in range(20)]
    df = spark.createDataFrame(rows, "s int, r int, y int")
    feats = [F.col("s"), (F.col("r") == 1).cast("int"), (F.col("r") == 2).cast("int")]
    b0, w = model.fit_logistic(df, feats, F.col("y"))
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(
        df.select(*[f.cast("double").alias(f"f{i}") for i, f in enumerate(feats)], F.col("y").cast("double").alias("label"))
    )
    m = LogisticRegression(regParam=1.0 / vec.count(), standardization=False, tol=1e-12, maxIter=500).fit(vec)
    assert b0 == pytest.approx(m.intercept, abs=1e-4)
    assert np.allclose(w, m.coefficients.toArray(), atol=1e-4)


def test_week_lookup(spark):
    df = spark.createDataFrame([(dt.date(2011, 1, 2),), (dt.date(2011, 1, 4),), (dt.date(2011, 1, 1),)], "d date")
    got = sorted(tuple(r) for r in encode.week_lookup(df, "d").collect())
    assert got == [("Week number", "2011-01-01 - 2011-01-01", 0), ("Week number", "2011-01-02 - 2011-01-04", 1)]


def test_column_helpers(spark):
    from spruce.operators import columns

    df = spark.createDataFrame(
        [(1, 0, 1, "x ", None), (2, 1, 0, "gone", "gone")], "id int, day_of_week_Monday int, day_of_week_day int, a string, b string"
    )
    picked = columns.select_by_prefix(df, "day_of_week_", ["id"])
    assert picked.columns == ["id", "Monday", "day"]
    replaced = columns.replace_value(df, "gone", "0").where("id = 2").first()
    assert (replaced["a"], replaced["b"]) == ("0", "0")
    kept = df.where(columns.not_equal("b", "gone"))
    assert [r["id"] for r in kept.collect()] == [1]
    assert columns.drop_null_rows(df).count() == 1
    assert columns.project(df, drop=["a", "b"], rename={"id": "key"}).columns == ["key", "day_of_week_Monday", "day_of_week_day"]


def test_encoded_csv_scan(spark, scratch_dir):
    import os

    from spruce.sources.areas import read_encoded_csv

    path = os.path.join(scratch_dir, "areas.csv")
    # made-up area rows in a single-byte encoding, with a Welsh letter
    with open(path, "wb") as fh:
        fh.write("Local Area (2011 LSOA),Local Authority,Education\nW01000001,Ynys Môn,12\n".encode("latin-1"))
    out = read_encoded_csv(spark, path, {"Local Area (2011 LSOA)": "lsoacode", "Local Authority": "name", "Education": "edust_rank"}, key="lsoacode")
    assert out.first()["name"] == "Ynys Môn" and out.columns == ["lsoacode", "name", "edust_rank"]


def test_distributed_label_codes_match_sorted_order(spark):
    rng = np.random.default_rng(9)
    values = [f"v{int(x):05d}" for x in rng.integers(0, 3000, 5000)] + [None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v string")
    coded, lookup = encode.label_encode_distributed(df, "v", partitions=7)
    vocab = sorted({v for v in values if v is not None})
    expected = {v: i for i, v in enumerate(vocab)}
    got = {r["id"]: r["v"] for r in coded.collect()}
    assert all(got[i] == (expected[v] if v is not None else None) for i, v in enumerate(values))
    assert sorted((r["Value"], r["Encoding"]) for r in lookup.collect()) == sorted(expected.items())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    import os

    from spruce.plans import clean as recipe
    from spruce.sources.accidents import read_raw_accidents

    raw = read_raw_accidents(spark, os.path.join(small_dir, "accidents.parquet"))
    shuffled = raw.repartition(7, "police_force")
    a = recipe.current_records(raw)
    b = recipe.current_records(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    modes_a = impute.impute_group_mode(a, "road_type", ["first_road_class"])
    modes_b = impute.impute_group_mode(b.repartition(3), "road_type", ["first_road_class"])
    assert modes_a.exceptAll(modes_b).count() == 0
    kept_a = dedup.drop_duplicates(a, "accident_index", ["accident_reference", "received_at"], "copies")
    kept_b = dedup.drop_duplicates(b.repartition(5), "accident_index", ["accident_reference", "received_at"], "copies")
    assert kept_a.exceptAll(kept_b).count() == 0 and kept_b.exceptAll(kept_a).count() == 0
