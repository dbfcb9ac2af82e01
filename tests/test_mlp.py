import numpy as np

from tidewater.ml import mlp


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = mlp.init_params(3, (5, 4), seed=1)
    x = rng.normal(size=(7, 3))
    y = rng.normal(size=7)
    pred, cache, last_h = mlp._forward({k: v.copy() for k, v in p.items()}, x, (5, 4), (), True, rng)
    grads = mlp._backward(p, cache, last_h, pred, y, (5, 4))

    def loss(q):
        out, _, _ = mlp._forward({k: v.copy() for k, v in q.items()}, x, (5, 4), (), True, rng)
        return ((out - y) ** 2).mean()

    for key in ("W0", "b1", "g0", "be1", "W2"):
        flat = p[key].ravel()
        for j in range(min(3, flat.size)):
            q = {k: v.copy() for k, v in p.items()}
            q[key].ravel()[j] += 1e-6
            up = loss(q)
            q[key].ravel()[j] -= 2e-6
            down = loss(q)
            assert abs((up - down) / 2e-6 - grads[key].ravel()[j]) < 1e-4, key


def test_data_parallel_training_beats_constant(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(400, 3))
    y = 10 * x[:, 0] + 5 * np.sin(6 * x[:, 1]) + rng.normal(scale=0.3, size=400)
    df = spark.createDataFrame([(i, float(a), float(b), float(c), float(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))], "id long, a double, b double, c double, y double")
    params = mlp.train(df, "id", ["a", "b", "c"], "y", epochs=150, rounds=3, rows_per_shard=150, dropout=(0.0, 0.0, 0.0), lr=0.01)
    pred = np.array([r.prediction for r in mlp.score(df, params, ["a", "b", "c"]).orderBy("a").collect()])
    truth = np.array([r.y for r in df.orderBy("a").collect()])
    assert ((pred - truth) ** 2).mean() < 0.5 * truth.var()


def test_training_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(i, *map(float, rng.uniform(size=3))) for i in range(200)], "id long, a double, b double, y double")
    one, other = (mlp.train(d, "id", ["a", "b"], "y", epochs=6, rounds=2, rows_per_shard=60) for d in (df.coalesce(1), df.repartition(7, "b")))
    assert all((one[k] == other[k]).all() for k in one)


def test_shards_trained_side_by_side_do_not_affect_each_other():
    rng = np.random.default_rng(4)
    shards = [(rng.uniform(size=(n, 3)), rng.uniform(size=n)) for n in (70, 33, 5, 64)]
    start, rest = mlp.init_params(3, (5, 4), seed=1), ((5, 4), (0.3, 0.2), 3, 16, 0.01)
    together = mlp.local_epochs(start, shards, *rest, [7, 8, 9, 10])
    for shard, seed, got in zip(shards, (7, 8, 9, 10), together):
        (want,) = mlp.local_epochs(start, [shard], *rest, [seed])
        assert all((got[k] == want[k]).all() for k in start)
        assert (got["W0"] != start["W0"]).any()
