import numpy as np
import pytest

from tests.conftest import table_dir
from tests.oracle import assert_same, duck
from tidewater.plans import survey

CASES = [
    (survey.survey_column_prune, survey.SURVEY_COLUMN_PRUNE_SQL),
    (survey.survey_factorize, survey.SURVEY_FACTORIZE_SQL),
    (survey.survey_label_binarize, survey.SURVEY_LABEL_BINARIZE_SQL),
    (survey.survey_standardize, survey.SURVEY_STANDARDIZE_SQL),
    (survey.survey_impute_mean, survey.SURVEY_IMPUTE_MEAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_survey_steps_match_sql(spark, job, sql, scale):
    root = table_dir(scale)
    assert_same(job(spark, root), root, sql)


def test_standardize_and_impute(spark, odd):
    z = survey.survey_standardize(spark, odd).toPandas()
    filled = survey.survey_impute_mean(spark, odd).toPandas()
    assert len(z) == len(filled)
    for c in z.columns[1:]:
        vals = z[c].dropna()
        if len(vals):
            assert abs(vals.mean()) < 1e-9
            assert vals.std(ddof=0) == pytest.approx(1.0, abs=1e-9) or (vals == 0).all()
        assert filled[c].isna().sum() == 0 or z[c].isna().all()


def test_logistic_fit_is_stationary(spark, sf001):
    coef = {r.feature: r.coefficient for r in survey.survey_logistic_fit(spark, sf001).collect()}
    data = survey.prepared(survey.survey(spark, sf001)).toPandas()
    cols = survey.feature_columns(survey.survey(spark, sf001))
    X = data[cols].to_numpy(float)
    s = np.where(data["label"].to_numpy() == 1, 1.0, -1.0)
    w = np.array([coef[c] for c in cols])
    b = coef["(intercept)"]
    m = s * (X @ w + b)
    g = 1 / (1 + np.exp(m))
    grad_w = w - X.T @ (s * g)
    grad_b = -(s * g).sum()
    assert np.abs(grad_w).max() < 1e-6 and abs(grad_b) < 1e-6


def test_cross_val_metrics_and_matrix(spark, sf001):
    pred = survey.survey_cross_val_predict(spark, sf001)
    rows = pred.collect()
    n_labelled = duck(sf001, "SELECT count(*) FROM survey WHERE cons_general IS NOT NULL AND NOT isnan(cons_general)")[0][0]
    assert len(rows) == n_labelled == len({r.id for r in rows})
    by_label = {}
    for r in sorted(rows, key=lambda r: r.id):
        k = by_label.setdefault(r.label, 0)
        assert r.fold == k % 5
        by_label[r.label] = k + 1
    m = survey.binary_metrics(pred).first()
    matrix = {(r.target, r.predicted): r["count"] for r in survey.confusion_matrix(pred).collect()}
    assert set(matrix) == {(0, 0), (0, 1), (1, 0), (1, 1)} and sum(matrix.values()) == m.n
    assert m.accuracy == pytest.approx((matrix[0, 0] + matrix[1, 1]) / m.n)


def test_long_dictionaries_give_the_same_codes(spark, odd, monkeypatch):
    short = survey.survey_factorize(spark, odd).collect()
    monkeypatch.setattr(survey.feat, "BROADCAST_BYTES", 0)
    assert sorted(survey.survey_factorize(spark, odd).collect()) == sorted(short)
