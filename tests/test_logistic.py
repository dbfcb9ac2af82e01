"""Logistic regression where full Newton steps overshoot."""

import numpy as np
import pytest

from tidewater.ml import logistic


def _rows(spark):
    # Made-up rows: labels nearly separable, one feature far larger than its effect.
    rng = np.random.default_rng(4)
    x = np.column_stack([rng.normal(size=300) * 30, rng.standard_cauchy(300) * 20])
    y = (x[:, 0] + rng.normal(size=300) > 25).astype(float)
    return x, y, spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")


def test_reaches_the_optimum(spark):
    x, y, df = _rows(spark)
    w, b = logistic.fit_many(df, ["a", "b"], "y", c=100.0)[-1]
    slope = np.exp(-np.logaddexp(0, -(x @ w + b))) - y
    assert np.abs(100.0 * x.T @ slope + w).max() < 1e-4
    assert abs(slope.sum()) < 1e-6


def test_says_when_it_does_not_converge(spark):
    with pytest.raises(RuntimeError, match="converge"):
        logistic.fit_many(_rows(spark)[2], ["a", "b"], "y", max_iter=2)
