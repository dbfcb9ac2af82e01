"""L2-penalised logistic regression for several row subsets at once, by Newton's method.

Objective per model: ``|w|^2 / (2C) + sum log(1 + exp(-s (w.x + b)))`` over its rows,
``s = +1`` for label 1 and ``-1`` for label 0, intercept unpenalised.  The
problem is strictly convex, so Newton steps converge to the unique optimum in
a handful of iterations; a step that raises the objective is halved.  Each iteration is one pass over the partitioned rows:
every partition adds, for every model whose rows it holds, the gradient and
Hessian of its rows (``p + 1`` and ``(p + 1)^2`` numbers), and the driver sums
those partials and takes the step.  Fold models of a cross-validation are
fitted together: model ``f`` uses the rows whose fold is not ``f``; model ``-1``
uses all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _partials(rows: DataFrame, features: Sequence[str], models: Sequence[int], weights: np.ndarray, c: float):
    k = len(features)
    shared = rows.sparkSession.sparkContext.broadcast(weights)

    def step(batches):
        import pandas as pd

        w_all = shared.value
        acc = {m: [np.zeros(k + 1), np.zeros((k + 1, k + 1)), 0.0] for m in models}
        for pdf in batches:
            x = np.hstack([pdf[[f"x{i}" for i in range(k)]].to_numpy(float), np.ones((len(pdf), 1))])
            y = pdf["y"].to_numpy(float)
            fold = pdf["fold"].to_numpy()
            for j, m in enumerate(models):
                mask = fold != m if m >= 0 else np.ones(len(pdf), bool)
                xm, ym = x[mask], y[mask]
                z = xm @ w_all[j]
                p = np.exp(-np.logaddexp(0.0, -z))
                acc[m][0] += xm.T @ (p - ym) * c
                acc[m][1] += (xm * (p * (1 - p) * c)[:, None]).T @ xm
                acc[m][2] += float((np.logaddexp(0.0, z) - ym * z).sum()) * c
        yield pd.DataFrame(
            {"model": list(acc), "grad": [a[0].tolist() for a in acc.values()], "hess": [a[1].ravel().tolist() for a in acc.values()], "loss": [a[2] for a in acc.values()]}
        )

    out = rows.mapInPandas(step, "model int, grad array<double>, hess array<double>, loss double").collect()
    shared.unpersist()
    total = {m: [np.zeros(k + 1), np.zeros((k + 1, k + 1)), 0.0] for m in models}
    for r in out:
        total[r["model"]][0] += np.array(r["grad"])
        total[r["model"]][1] += np.array(r["hess"]).reshape(k + 1, k + 1)
        total[r["model"]][2] += r["loss"]
    return total


def fit_many(
    data: DataFrame,
    features: Sequence[str],
    label: str,
    fold: str | None = None,
    models: Sequence[int] = (-1,),
    c: float = 1.0,
    max_iter: int = 50,
    tol: float = 1e-10,
) -> dict[int, tuple[np.ndarray, float]]:
    """Fit every model in ``models`` (fold to leave out, or -1 for all rows); returns weights and intercept."""
    k = len(features)
    rows = data.select(
        *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
        F.col(label).cast("double").alias("y"),
        (F.col(fold).cast("int") if fold else F.lit(-2)).alias("fold"),
    ).cache()
    weights = np.zeros((len(models), k + 1))
    last, lowest = weights.copy(), np.full(len(models), np.inf)
    penalty = np.diag([1.0] * k + [0.0])
    for _ in range(max_iter):
        total = _partials(rows, features, models, weights, c)
        for j, m in enumerate(models):
            grad, hess, loss = total[m]
            w = weights[j].copy()
            loss += 0.5 * w @ penalty @ w
            if loss > lowest[j] * (1 + 1e-9):  # the last step went too far: take half of it
                weights[j] = (w + last[j]) / 2
            else:
                last[j], lowest[j] = w, loss
                weights[j] = w - np.linalg.solve(hess + penalty, grad + penalty @ w)
        if np.abs(weights - last).max() < tol:
            break
    else:
        raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    rows.unpersist()
    return {m: (weights[j][:k].copy(), float(weights[j][k])) for j, m in enumerate(models)}


def decision(features: Sequence[str], weights: np.ndarray, intercept: float) -> Column:
    """``w.x + b`` as a column expression."""
    expr = F.lit(float(intercept))
    for f, w in zip(features, weights):
        expr = expr + F.col(f).cast("double") * F.lit(float(w))
    return expr
