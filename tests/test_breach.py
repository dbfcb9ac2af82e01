import numpy as np
import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same, duck
from tidewater.plans import breach

CASES = [
    (breach.breach_date_features, breach.BREACH_DATE_FEATURES_SQL),
    (breach.sector_label_encode, breach.SECTOR_LABEL_ENCODE_SQL),
    (breach.breach_one_hot, breach.BREACH_ONE_HOT_SQL),
    (breach.breach_random_split, breach.BREACH_RANDOM_SPLIT_SQL),
    (breach.breach_ordered_split, breach.BREACH_ORDERED_SPLIT_SQL),
    (breach.breach_minmax_scale, breach.BREACH_MINMAX_SCALE_SQL),
    (breach.scoring_column_align, breach.SCORING_COLUMN_ALIGN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breach_features_match_sql(spark, job, sql, scale):
    root = table_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_mae_affine_forecast_near_optimal(spark, sf001):
    out = breach.mae_affine_forecast(spark, sf001).collect()
    assert out and len({r.mae_test for r in out}) == 1
    pts = sorted((r.t, r.predicted) for r in out)
    (t0, p0), (t1, p1) = pts[0], pts[-1]
    slope = (p1 - p0) / (t1 - t0) if t1 != t0 else 0.0
    train = duck(sf001, "SELECT 12 * year(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d')) + month(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d')) AS t, count_victims FROM (SELECT DISTINCT ON (report_id) * FROM breach_counts WHERE count_victims IS NOT NULL AND TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d') IS NOT NULL) ORDER BY TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d'), report_id")
    m = int(len(train) * 0.8)
    tt = np.array([r[0] for r in train[:m]], float)
    yy = np.array([r[1] for r in train[:m]], float)
    obj = np.abs(yy - (slope * (tt - t0) + p0)).sum()
    best = min(np.abs(yy - ((yy[j] - yy[i]) / (tt[j] - tt[i]) * (tt - tt[i]) + yy[i])).sum() for i in range(len(tt)) for j in range(i + 1, len(tt)) if tt[j] != tt[i])
    assert obj <= best * 1.001


def test_ridge_forecast_chain(spark, sf001):
    search = breach.ridge_alpha_search(spark, sf001).collect()
    assert len(search) == 5 and sum(r.chosen for r in search) == 1
    metrics = breach.ridge_holdout_metrics(spark, sf001).first()
    assert metrics.n > 0 and metrics.mae >= 0
    reload = breach.model_save_reload(spark, sf001).collect()
    assert reload and all(r.before == r.after for r in reload)
    scored = breach.breach_batch_scoring(spark, sf001)
    n_scoring = duck(sf001, "SELECT count(*) FROM breach_counts WHERE count_victims IS NULL")[0][0]
    assert scored.count() == n_scoring
    by_id = {r.report_id: r.prediction for r in scored.collect()}
    assert all(abs(by_id[r.report_id] - r.after) < 1e-6 for r in reload)


def test_forest_forecast_handles_missing_sectors(spark, odd):
    import math

    rows = breach.breach_forest_forecast(spark, odd).collect()
    n_test = duck(odd, """SELECT count(*) FROM (SELECT DISTINCT * FROM breach_counts WHERE count_victims IS NOT NULL
                          AND TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d') IS NOT NULL)
                          WHERE ('0x' || substr(md5('42:' || report_id), 1, 8))::BIGINT / 4294967296.0 < 0.2""")[0][0]
    assert len(rows) == n_test
    assert all(r.predicted_count == math.floor(r.predicted) - 1 for r in rows)


def test_forest_grid_search_chooses_one_point(spark, sf0001):
    rows = breach.forest_grid_search(spark, sf0001).collect()
    assert len(rows) == len(breach.FOREST_DEPTHS) * len(breach.FOREST_MIN_LEAF)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1 and chosen[0].mean_mse == min(r.mean_mse for r in rows)


def _closed_form_ridge(X, y, alpha):
    xm, ym = X.mean(0), y.mean()
    Xc = X - xm
    w = np.linalg.solve(Xc.T @ Xc + alpha * np.eye(X.shape[1]), Xc.T @ (y - ym))
    return w, ym - xm @ w


def test_ridge_search_matches_closed_form(spark, sf001):
    import hashlib

    got = {r.alpha: r.mean_r2 for r in breach.ridge_alpha_search(spark, sf001).collect()}
    rows = duck(
        sf001,
        """SELECT DISTINCT report_id, sector, country, group_name,
                  month(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d')) AS m, year(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d')) AS y,
                  count_victims FROM breach_counts
           WHERE count_victims IS NOT NULL AND TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d') IS NOT NULL""",
    )

    def unit(seed, rid):
        return int(hashlib.md5(f"{seed}:{rid}".encode()).hexdigest()[:8], 16) / 2**32

    train = [r for r in rows if unit(42, r[0]) >= 0.1]
    folds = [int(5 * unit(43, r[0])) for r in train]

    def design(rs, vocab):
        out = []
        for r in rs:
            ind = [1.0 if r[1 + j] is not None and r[1 + j] == v else 0.0 for j, vs in enumerate(vocab) for v in vs]
            out.append([float(r[4]), float(r[5]), *ind])
        return np.array(out)

    for alpha in breach.ALPHAS:
        scores = []
        for f in range(5):
            fit = [r for r, k in zip(train, folds) if k != f]
            held = [r for r, k in zip(train, folds) if k == f]
            vocab = [sorted({r[1 + j] for r in fit if r[1 + j] is not None}) for j in range(3)]
            w, b = _closed_form_ridge(design(fit, vocab), np.array([float(r[6]) for r in fit]), alpha)
            yh = design(held, vocab) @ w + b
            yt = np.array([float(r[6]) for r in held])
            scores.append(1 - ((yt - yh) ** 2).sum() / ((yt - yt.mean()) ** 2).sum())
        assert abs(got[alpha] - np.mean(scores)) < 1e-6, alpha


def test_splits_are_complete_disjoint_and_independent_of_partitioning(spark, odd):
    c = breach.counts(spark, odd)
    a = {r.report_id: r.is_test for r in breach.random_split(c).collect()}
    b = {r.report_id: r.is_test for r in breach.random_split(c.repartition(7, "sector")).collect()}
    assert a == b
    n_labelled = duck(odd, "SELECT count(DISTINCT report_id) FROM breach_counts WHERE count_victims IS NOT NULL")[0][0]
    assert len(a) == n_labelled
    o1 = {r.report_id: r.is_train for r in breach.ordered_split(c).collect()}
    o2 = {r.report_id: r.is_train for r in breach.ordered_split(c.repartition(5)).collect()}
    assert o1 == o2 and sum(o1.values()) == int(0.8 * len(o1))


def test_a_missing_prediction_gives_no_count(spark):
    df = spark.createDataFrame([(None,), (0.4,), (7.9,)], "p double")
    assert [r[0] for r in df.select(breach.to_count(df["p"])).collect()] == [None, 0, 6]
