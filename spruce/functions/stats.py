"""Statistical special functions applied to small aggregated results."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _log_gamma_series(a: float, x: float) -> float:
    """Lower regularised gamma P(a, x) by its power series (x < a + 1)."""
    term = 1.0 / a
    total = term
    n = a
    for _ in range(10_000):
        n += 1.0
        term *= x / n
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total * math.exp(-x + a * math.log(x) - math.lgamma(a))


def _upper_gamma_fraction(a: float, x: float) -> float:
    """Upper regularised gamma Q(a, x) by Lentz's continued fraction (x >= a + 1)."""
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return math.exp(-x + a * math.log(x) - math.lgamma(a)) * h


def upper_regularized_gamma(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), the chi-square survival function at
    ``2x`` with ``2a`` degrees of freedom."""
    if x is None or a is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    if x <= 0:
        return 1.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _log_gamma_series(a, x))
    return _upper_gamma_fraction(a, x)


@F.pandas_udf(T.DoubleType())
def chi2_survival(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """p-value of a chi-square statistic: Q(dof / 2, stat / 2); 1 at dof 0."""
    out = np.empty(len(stat))
    for i, (s, k) in enumerate(zip(stat.to_numpy(dtype=float), dof.to_numpy(dtype=float))):
        out[i] = 1.0 if k <= 0 else upper_regularized_gamma(k / 2.0, s / 2.0)
    return pd.Series(out)


def chi2_p_value(stat: Column, dof: Column) -> Column:
    return chi2_survival(stat, dof)
