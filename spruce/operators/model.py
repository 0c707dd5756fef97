"""Penalised binary logistic regression fitted on aggregated rows.

The objective is ``0.5 |w|^2 / C + sum of log-losses`` with a free,
unpenalised intercept. Training rows are first reduced with one aggregate to
``(features, label, weight)``: with categorical or ordinal features that is
a handful of rows however large the table is. When the reduced table is
small, the exact optimum is found by Newton's method on it; otherwise MLlib's
``LogisticRegression`` fits the same objective on the distributed reduced
table (``regParam = 1 / (C * total weight)``, no standardisation, weights).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.operators.small import bounded_collect


def fit_weighted_rows(X: np.ndarray, y: np.ndarray, w: np.ndarray, C: float = 1.0) -> tuple[float, list[float]]:
    """Exact fit on a small reduced table: ``X`` features, ``y`` 0/1 labels,
    ``w`` row weights. Returns ``(intercept, coefficients)``."""
    if len(y) == 0:
        return 0.0, [0.0] * X.shape[1]
    beta = _newton(X, y, w, C)
    return float(beta[0]), [float(b) for b in beta[1:]]


def _newton(X: np.ndarray, y: np.ndarray, w: np.ndarray, C: float) -> np.ndarray:
    """Minimise 0.5/C |beta[1:]|^2 + sum w * logloss; beta[0] is the intercept."""
    Xb = np.hstack([np.ones((X.shape[0], 1)), X])
    beta = np.zeros(Xb.shape[1])
    pen = np.eye(Xb.shape[1]) / C
    pen[0, 0] = 0.0
    for _ in range(100):
        eta = Xb @ beta
        p = 1.0 / (1.0 + np.exp(-eta))
        grad = Xb.T @ (w * (p - y)) + pen @ beta
        H = (Xb * (w * p * (1 - p))[:, None]).T @ Xb + pen
        step = np.linalg.solve(H + 1e-12 * np.eye(len(beta)), grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def fit_logistic(train: DataFrame, features: Sequence[Column], label: Column, C: float = 1.0) -> tuple[float, list[float]]:
    """Fit on rows of ``train`` (all features and the 0/1 label non-null).

    Returns ``(intercept, coefficients)`` in the order of ``features``.
    """
    names = [f"f{i}" for i in range(len(features))]
    reduced = (
        train.select(*[f.cast("double").alias(n) for f, n in zip(features, names)], label.cast("double").alias("label"))
        .groupBy(*names, "label")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    rows = bounded_collect(reduced)
    if rows is not None:
        if not rows:
            return 0.0, [0.0] * len(names)
        arr = np.array([[r[n] for n in names] + [r["label"], r["weight"]] for r in rows], dtype=float)
        beta = _newton(arr[:, : len(names)], arr[:, -2], arr[:, -1], C)
        return float(beta[0]), [float(b) for b in beta[1:]]
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    total = reduced.agg(F.sum("weight")).first()[0]
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(reduced)
    model = LogisticRegression(
        regParam=1.0 / (C * total), elasticNetParam=0.0, standardization=False, weightCol="weight",
        tol=1e-12, maxIter=1000, fitIntercept=True,
    ).fit(vec)
    return float(model.intercept), [float(v) for v in model.coefficients.toArray()]


def linear_score(features: Sequence[Column], intercept: float, coefficients: Sequence[float]) -> Column:
    """``intercept + sum(coef * feature)`` as a column expression."""
    s = F.lit(float(intercept))
    for f, c in zip(features, coefficients):
        s = s + f.cast("double") * F.lit(float(c))
    return s
