"""Feed-forward regression network trained data-parallel on Spark.

Architecture: dense ReLU layers, each followed by batch normalisation and
(optionally) dropout, then a linear output; mean squared error, Adam.

Training is model averaging over shards.  Rows are hashed into shards of at
most ``rows_per_shard`` rows; each round broadcasts the current parameters,
every shard runs ``epochs / rounds`` local epochs of mini-batch Adam on an
executor, where a task trains several shards side by side, and the driver averages the returned
parameter vectors (weights, biases and batch-norm running statistics),
weighted by shard size.  Only parameter vectors -- a few thousand numbers per
shard -- travel to the driver; scoring broadcasts the final parameters to a
pandas function over the rows to score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import checkpoint_root

BN_MOMENTUM = 0.99
BN_EPS = 1e-3
ADAM = (0.9, 0.999, 1e-7)
#: Shards whose networks a task trains together, at most.
STACK = 16


def init_params(n_in: int, hidden: Sequence[int], seed: int) -> dict[str, np.ndarray]:
    """Glorot-uniform weights, zero biases, unit scale and zero shift, running mean 0 and variance 1."""
    rng = np.random.default_rng(seed)
    p = {}
    sizes = [n_in, *hidden, 1]
    for i, (a, b) in enumerate(zip(sizes[:-1], sizes[1:])):
        lim = math.sqrt(6.0 / (a + b))
        p[f"W{i}"] = rng.uniform(-lim, lim, size=(a, b))
        p[f"b{i}"] = np.zeros(b)
        if i < len(hidden):
            p[f"g{i}"] = np.ones(b)
            p[f"be{i}"] = np.zeros(b)
            p[f"rm{i}"] = np.zeros(b)
            p[f"rv{i}"] = np.ones(b)
    return p


def _forward(p, x, hidden, dropout, train, rng):
    cache = []
    h = x
    for i in range(len(hidden)):
        z = h @ p[f"W{i}"] + p[f"b{i}"][..., None, :]
        a = np.maximum(z, 0.0)
        if train:
            mu = np.add.reduce(a, axis=-2, keepdims=True) / a.shape[-2]
            centred = a - mu
            var = np.add.reduce(centred * centred, axis=-2, keepdims=True) / a.shape[-2]
            p[f"rm{i}"][...] = BN_MOMENTUM * p[f"rm{i}"] + (1 - BN_MOMENTUM) * mu[..., 0, :]
            p[f"rv{i}"][...] = BN_MOMENTUM * p[f"rv{i}"] + (1 - BN_MOMENTUM) * var[..., 0, :]
        else:
            centred, var = a - p[f"rm{i}"][..., None, :], p[f"rv{i}"][..., None, :]
        inv = 1.0 / np.sqrt(var + BN_EPS)
        xhat = centred * inv
        y = p[f"g{i}"][..., None, :] * xhat + p[f"be{i}"][..., None, :]
        rate = dropout[i] if i < len(dropout) else 0.0
        mask = (rng.random(y.shape) >= rate) / (1.0 - rate) if (train and rate > 0) else None
        out = y * mask if mask is not None else y
        cache.append((h, z, xhat, inv, mask))
        h = out
    k = len(hidden)
    pred = h @ p[f"W{k}"] + p[f"b{k}"][..., None, :]
    return pred[..., 0], cache, h


def _backward(p, cache, last_h, pred, y, hidden):
    m = y.shape[-1]
    g = {}
    d = (2.0 / m) * (pred - y)[..., None]
    k = len(hidden)
    g[f"W{k}"] = last_h.swapaxes(-1, -2) @ d
    g[f"b{k}"] = np.add.reduce(d, axis=-2)
    dh = d @ p[f"W{k}"].swapaxes(-1, -2)
    for i in reversed(range(k)):
        h_in, z, xhat, inv, mask = cache[i]
        if mask is not None:
            dh = dh * mask
        g[f"g{i}"] = np.add.reduce(dh * xhat, axis=-2)
        g[f"be{i}"] = np.add.reduce(dh, axis=-2)
        dxhat = dh * p[f"g{i}"][..., None, :]
        spread = np.add.reduce(dxhat * xhat, axis=-2, keepdims=True)
        da = inv / m * (m * dxhat - np.add.reduce(dxhat, axis=-2, keepdims=True) - xhat * spread)
        dz = da * (z > 0)
        g[f"W{i}"] = h_in.swapaxes(-1, -2) @ dz
        g[f"b{i}"] = np.add.reduce(dz, axis=-2)
        if i:
            dh = dz @ p[f"W{i}"].swapaxes(-1, -2)
    return g


class _Chances:
    """Random numbers for a stack of networks, each from its own generator."""

    def __init__(self, rngs):
        self.rngs = rngs

    def random(self, shape):
        out = np.empty(shape)
        for rng, own in zip(self.rngs, out, strict=True):
            rng.random(out=own)
        return out


def local_epochs(p, shards, hidden, dropout, epochs, batch_size, lr, seeds):
    """Mini-batch Adam over ``epochs`` passes of each shard (features, labels); returns each shard's parameters.

    Every shard trains a network of its own, which starts from ``p`` and does not depend on the others.  The
    networks take their steps together as one stack of matrices, since a step on a few rows costs little
    more for many networks than for one.
    """
    trainable = [k for k in p if not k.startswith(("rm", "rv"))]
    order = trainable + [k for k in p if k not in trainable]
    n_trainable = sum(p[k].size for k in trainable)
    flat = np.tile(_flatten(p, order), (len(shards), 1))
    mom, vel = np.zeros((2, len(shards), n_trainable))
    rngs = [np.random.default_rng(s) for s in seeds]
    steps = [0] * len(shards)
    b1, b2, eps = ADAM

    def stepper(own: slice):
        """A function that takes one step of the networks in ``own``."""
        q, chances = _unflatten(flat[own], p, order), _Chances(rngs[own])
        weights, m, v = flat[own, :n_trainable], mom[own], vel[own]

        def step(x, y):
            pred, cache, last_h = _forward(q, x, hidden, dropout, True, chances)
            grads = _backward(q, cache, last_h, pred, y, hidden)
            g = np.concatenate([grads[k].reshape(len(x), -1) for k in trainable], axis=1)
            steps[own] = [t + 1 for t in steps[own]]
            m[...] = b1 * m + (1 - b1) * g
            v[...] = b2 * v + (1 - b2) * g**2
            mhat = m / np.array([[1 - b1**t] for t in steps[own]])
            vhat = v / np.array([[1 - b2**t] for t in steps[own]])
            weights[...] -= lr * mhat / (np.sqrt(vhat) + eps)

        return step

    together, alone = stepper(slice(0, len(shards))), [stepper(slice(i, i + 1)) for i in range(len(shards))]
    common = min(len(y) for _, y in shards) // batch_size * batch_size  # rows that all shards have in full batches
    for _ in range(epochs):
        mixed = [(x[o], y[o]) for (x, y), o in zip(shards, [rng.permutation(len(y)) for rng, (_, y) in zip(rngs, shards, strict=True)], strict=True)]
        xs, ys = np.stack([x[:common] for x, _ in mixed]), np.stack([y[:common] for _, y in mixed])
        for s in range(0, common, batch_size):
            together(xs[:, s : s + batch_size], ys[:, s : s + batch_size])
        for step, (x, y) in zip(alone, mixed, strict=True):
            for s in range(common, len(y), batch_size):
                step(x[None, s : s + batch_size], y[None, s : s + batch_size])
    return [_unflatten(own, p, order) for own in flat]


def predict(p, x, hidden) -> np.ndarray:
    """Network values for the rows of ``x`` in inference mode (running batch-norm statistics, no dropout)."""
    pred, _, _ = _forward(p, x, hidden, (), False, None)
    return pred


def _flatten(p: dict[str, np.ndarray], keys: list[str]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in keys])


def _unflatten(vec: np.ndarray, like: dict[str, np.ndarray], keys: list[str]) -> dict[str, np.ndarray]:
    """Views of the parameters in a vector, or in a stack of vectors."""
    out, pos = {}, 0
    for k in keys:
        size = like[k].size
        out[k] = vec[..., pos : pos + size].reshape(*vec.shape[:-1], *like[k].shape)
        pos += size
    return out


def train(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    hidden: Sequence[int] = (32, 16, 8, 4),
    dropout: Sequence[float] = (0.4, 0.3, 0.2),
    epochs: int = 500,
    batch_size: int = 32,
    lr: float = 0.001,
    rounds: int = 10,
    rows_per_shard: int = 10_000,
    seed: int = 42,
) -> dict[str, np.ndarray]:
    """Fit the network on the rows of ``rows`` whose features and label are all present; return its parameters.

    ``key`` decides a row's shard and its place there, so the same rows give the
    same network however they are partitioned and whatever the cluster.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    data = rows.select(F.col(key).alias("key"), *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], F.col(label).cast("double").alias("y"))
    complete = F.col("y").isNotNull() & ~F.isnan("y")
    for i in range(len(features)):
        complete = complete & F.col(f"x{i}").isNotNull() & ~F.isnan(f"x{i}")
    data = data.where(complete)
    n = data.count()
    shards = max(1, math.ceil(n / rows_per_shard))
    data = data.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)))
    waves = math.ceil(shards / (spark.sparkContext.defaultParallelism * STACK))
    stack = math.ceil(shards / (spark.sparkContext.defaultParallelism * waves))
    data = data.repartitionById(math.ceil(shards / stack), F.floor(F.col("shard") / stack).cast("int")).checkpoint(eager=True)
    params = init_params(len(features), hidden, seed)
    keys = sorted(params)
    per_round = max(1, epochs // rounds)
    columns = [f"x{i}" for i in range(len(features))]
    hid, drop = tuple(hidden), tuple(dropout)

    def shard_fitter(current, like, r):
        def fit_shards(batches):
            import pandas as pd

            found = list(batches)
            if not sum(map(len, found)):
                return
            own = {int(s): rows for s, rows in pd.concat(found).sort_values(["key", *columns, "y"]).groupby("shard")}
            start = _unflatten(current.value, like, keys)
            parts = [(rows[columns].to_numpy(float), rows["y"].to_numpy(float)) for rows in own.values()]
            fitted = local_epochs(start, parts, hid, drop, per_round, batch_size, lr, [seed + 1000 * r + s for s in own])
            yield pd.DataFrame({"shard": list(own), "n": [len(y) for _, y in parts], "params": [_flatten(p, keys).tolist() for p in fitted]})

        return fit_shards

    for r in range(rounds):
        current = spark.sparkContext.broadcast(_flatten(params, keys))
        fit_shards = shard_fitter(current, {k: v.copy() for k, v in params.items()}, r)
        results = data.mapInPandas(fit_shards, "shard long, n long, params array<double>").collect()
        results.sort(key=lambda row: row["shard"])  # one order of summation
        total = sum(row["n"] for row in results)
        avg = sum(np.array(row["params"]) * row["n"] for row in results) / total
        params = _unflatten(avg, params, keys)
        current.unpersist()
    return params


def score(rows: DataFrame, params: dict[str, np.ndarray], features: Sequence[str], hidden: Sequence[int] = (32, 16, 8, 4), out: str = "prediction") -> DataFrame:
    """``rows`` with ``out``: the network's value, null where a feature is null."""
    spark = rows.sparkSession
    keys = sorted(params)
    shared = spark.sparkContext.broadcast(_flatten(params, keys))
    like = {k: v.copy() for k, v in params.items()}
    hid = tuple(hidden)
    schema = T.StructType([*rows.schema.fields, T.StructField(out, T.DoubleType())])

    def run(batches):
        p = _unflatten(shared.value, like, keys)
        for pdf in batches:
            x = pdf[list(features)].to_numpy(float)
            ok = ~np.isnan(x).any(axis=1)
            pred = np.full(len(pdf), np.nan)
            if ok.any():
                pred[ok] = predict(p, x[ok], hid)
            pdf[out] = np.where(ok, pred, None)
            yield pdf

    return rows.mapInPandas(run, schema)
