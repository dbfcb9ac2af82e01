"""Exact ridge regression as an MLlib pipeline stage.

Objective: ``|y - Xw - b|^2 + alpha |w|^2`` with an unpenalised intercept and
unscaled features.  Fitting needs only sufficient statistics: each partition
reduces its rows to ``n, sum x, sum y, X'X, X'y`` with NumPy, executors add those
partials, and the driver solves the centred ``(p x p)`` system.  The partials are bounded by the feature count, not the
row count, so this is the same plan as MLlib's normal-equation solver, without
its fallback to an iterative solver on ill-conditioned designs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial sums per fold that reach the driver, at most.
SUM_GROUPS = 16


class _RidgeParams(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    alpha = Param(Params._dummy(), "alpha", "L2 penalty on the weights", typeConverter=TypeConverters.toFloat)


class RidgeRegressionModel(Model, _RidgeParams, DefaultParamsReadable, DefaultParamsWritable):
    coefficients = Param(Params._dummy(), "coefficients", "fitted weights", typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "fitted intercept", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", alpha=1.0, coefficients=None, intercept=0.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", alpha=1.0, coefficients=[], intercept=0.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = F.array(*[F.lit(float(v)) for v in self.getOrDefault(self.coefficients)])
        x = vector_to_array(F.col(self.getOrDefault(self.featuresCol)))
        dot = F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return dataset.withColumn(self.getOrDefault(self.predictionCol), dot + F.lit(float(self.getOrDefault(self.intercept))))


class RidgeRegression(Estimator, _RidgeParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", alpha=1.0):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction", alpha=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RidgeRegressionModel:
        stats = fold_statistics(dataset, self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol))[0]
        w, b = solve(stats, self.getOrDefault(self.alpha))
        return RidgeRegressionModel(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=self.getOrDefault(self.labelCol),
            predictionCol=self.getOrDefault(self.predictionCol),
            alpha=self.getOrDefault(self.alpha),
            coefficients=[float(v) for v in w],
            intercept=float(b),
        )


def fold_statistics(dataset: DataFrame, features: str, label: str, fold: str | None = None) -> dict[int, dict]:
    """n, sum x, sum y, sum y^2, X'X and X'y per fold (0 for all rows, if there are none), from one pass.

    All of them stand in the products of the columns (1, x, y) with each other.
    Every partition makes one such matrix per fold.  Executors add them up, so
    SUM_GROUPS per fold reach the driver, however many partitions there are.
    """
    rows = dataset.select(
        vector_to_array(F.col(features)).alias("x"),
        F.col(label).cast("double").alias("y"),
        (F.col(fold).cast("int") if fold else F.lit(0)).alias("f"),
    ).where("y is not null and f is not null")

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for pdf in batches:
            for f, part in pdf.groupby("f"):
                z = np.column_stack([np.ones(len(part)), np.stack(part["x"].to_numpy()), part["y"].to_numpy(float)])
                total[f] = total.get(f, 0.0) + z.T @ z
        group = TaskContext.get().partitionId() % SUM_GROUPS
        yield pd.DataFrame({"f": list(total), "sum_group": group, "products": [t.ravel() for t in total.values()]})

    def add(some: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"f": some["f"].iloc[:1], "products": [some["products"].sum()]})

    parts = rows.mapInPandas(partials, "f int, sum_group int, products array<double>")
    total: dict[int, np.ndarray] = {}
    for r in parts.groupBy("f", "sum_group").applyInPandas(add, "f int, products array<double>").collect():
        total[r["f"]] = total.get(r["f"], 0.0) + np.array(r["products"])
    if not total:
        raise ValueError("no rows to fit")
    out = {}
    for f, flat in total.items():
        t = flat.reshape(math.isqrt(len(flat)), -1)
        out[f] = {"n": t[0, 0], "sx": t[0, 1:-1], "sy": t[0, -1], "syy": t[-1, -1], "xx": t[1:-1, 1:-1], "xy": t[1:-1, -1]}
    return out


def solve(stats: dict, alpha: float) -> tuple[np.ndarray, float]:
    """Weights and intercept of the centred ridge problem."""
    n = stats["n"]
    xbar, ybar = stats["sx"] / n, stats["sy"] / n
    sxx = stats["xx"] - n * np.outer(xbar, xbar)
    sxy = stats["xy"] - n * xbar * ybar
    a = sxx + alpha * np.eye(len(xbar))
    w = np.linalg.solve(a, sxy) if alpha > 0 else np.linalg.lstsq(a, sxy, rcond=None)[0]
    return w, ybar - xbar @ w


def _combine(stats: list[dict]) -> dict:
    return {k: sum(s[k] for s in stats) for k in ("n", "sx", "sy", "syy", "xx", "xy")}


def held_out_r2(fit: dict, held: dict, alpha: float) -> float:
    """R^2 on the held-out rows of the model fitted on ``fit``, from both sets' statistics alone."""
    w, b = solve(fit, alpha)
    n = held["n"]
    sse = held["syy"] - 2 * w @ held["xy"] - 2 * b * held["sy"] + w @ held["xx"] @ w + 2 * b * (w @ held["sx"]) + n * b * b
    sst = held["syy"] - held["sy"] ** 2 / n
    return float(1 - sse / sst) if sst > 0 else float("nan")


def cross_validated_r2(per_fold: dict[int, dict], alphas) -> list[tuple[float, float]]:
    """Mean held-out R^2 per alpha: each fold's model is fitted on the other folds' summed statistics."""
    folds = sorted(per_fold)
    out = []
    for a in alphas:
        scores = [held_out_r2(_combine([per_fold[g] for g in folds if g != f]), per_fold[f], a) for f in folds]
        out.append((a, float(np.mean(scores))))
    return out


def model_from_statistics(stats: dict, alpha: float, features: str = "features", label: str = "label", prediction: str = "prediction") -> RidgeRegressionModel:
    """A fitted ridge stage from summed sufficient statistics."""
    w, b = solve(stats, alpha)
    return RidgeRegressionModel(featuresCol=features, labelCol=label, predictionCol=prediction, alpha=alpha, coefficients=[float(v) for v in w], intercept=float(b))
