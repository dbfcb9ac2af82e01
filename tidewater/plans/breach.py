"""Breach-count forecasting jobs: monthly victim counts per sector, country and group.

Rows with a count are training material; rows without one (the latest months)
are to be forecast.  Features are month and year of the month-end date plus
either one-hot indicators (ridge) or an ordinal sector code (forest).  Splits
are hash-based per report id, so they are reproducible and independent of
partitioning.  ``*_SQL`` constants state the deterministic results in SQL.
"""

from __future__ import annotations

import logging

import math

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml import features as feat
from tidewater.ml import models
from tidewater.operators.positions import global_position
from tidewater.session import materialize, run_parallel, scratch_path
from tidewater.sources.tables import read_table

log = logging.getLogger(__name__)

STRING_COLUMNS = ["sector", "country", "group_name"]
ALPHAS = [0.01, 0.1, 1.0, 10.0, 100.0]
FOREST_DEPTHS = [3, 5, 7, 10]
FOREST_MIN_LEAF = [1, 2, 4]
#: Training rows per task of a forest fit.  Each task of a level sends statistics of every open node of the
#: hundred trees, so many tasks with few rows would spend their time on those.
FOREST_TASK_ROWS = 100_000
#: Forests fitted at once.
FOREST_FITS = 8
LABEL = "count_victims"


def counts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly victim counts as landed."""
    return read_table(spark, root, "breach_counts")


def with_dates(df: DataFrame) -> DataFrame:
    """Add the parsed month-end date and its month and year (null when unparseable)."""
    d = feat.parse_date("breach_month_end_date")
    return df.withColumn("month_end", d).withColumn("month", F.month(d)).withColumn("year", F.year(d))


def labelled(df: DataFrame) -> DataFrame:
    """Rows with a count, one per report id.  Rows sharing a report id are whole-row copies,
    so ``distinct`` removes them with a map-side-combined hash aggregate."""
    return df.where(F.col(LABEL).isNotNull()).distinct()


def breach_date_features(spark: SparkSession, root: str) -> DataFrame:
    """Every row with its month-end date replaced by month and year."""
    out = feat.date_features(counts(spark, root), "breach_month_end_date")
    return out.select("report_id", "sector", "country", "group_name", LABEL, "month", "year")


def sector_dictionary(df: DataFrame) -> DataFrame:
    """Sorted dictionary of the sectors seen in training rows (rows with a count)."""
    return feat.sorted_dictionary(df.where(F.col(LABEL).isNotNull()), "sector")


def sector_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Sector codes 0..k-1 in sorted order of training sectors; unseen sectors get k, null stays null."""
    c = counts(spark, root)
    return feat.label_encode(c, "sector", sector_dictionary(c), "sector_code").select("report_id", "sector", "sector_code")


def breach_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each row's set indicator names over the table-wide vocabulary of string values, and the vocabulary size."""
    c = counts(spark, root)
    size = feat.vocabulary(c, STRING_COLUMNS).agg(F.count(F.lit(1)).cast("int").alias("n_columns"))
    return c.select("report_id", feat.indicator_names(STRING_COLUMNS).alias("indicators")).crossJoin(F.broadcast(size))


def breach_minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Month, year and sector code scaled with the training rows' minimum and maximum."""
    c = counts(spark, root)
    coded = feat.label_encode(with_dates(c), "sector", sector_dictionary(c), "sector_code")
    rows = coded.select("report_id", LABEL, "month", "year", F.col("sector_code").alias("sector")).distinct()
    stats = feat.minmax_fit(rows.where(F.col(LABEL).isNotNull()), ["month", "year", "sector"])
    return feat.minmax_apply(rows, stats, ["month", "year", "sector"]).select("report_id", "month_s", "year_s", "sector_s")


def random_split(df: DataFrame, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """report_id, u and is_test for the labelled rows; u depends only on the seed and the id."""
    u = feat.split_unit(seed, "report_id")
    return labelled(df).select("report_id", u.alias("u"), (u < F.lit(test_share)).alias("is_test"))


def breach_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded, hash-based 90/10 holdout of the labelled rows."""
    return random_split(counts(spark, root))


def ordered_split(df: DataFrame, train_share: float = 0.8) -> DataFrame:
    """The earliest ``train_share`` of labelled rows with a date (by date, then id) train; the rest test."""
    rows = labelled(with_dates(df)).where(F.col("month_end").isNotNull()).select("report_id", "month_end", LABEL, "month", "year")
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    pos = global_position(rows, ["month_end", "report_id"], "_pos").crossJoin(F.broadcast(n))
    cut = F.floor(F.col("_n") * F.lit(train_share))
    return pos.select(*rows.columns, (F.col("_pos") < cut).alias("is_train"))


def breach_ordered_split(spark: SparkSession, root: str) -> DataFrame:
    """The earliest 80 % of labelled, dated rows train; the rest test."""
    return ordered_split(counts(spark, root)).select("report_id", "month_end", "is_train")


def scoring_column_align(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows' indicators kept or dropped against the training vocabulary, and the model width."""
    c = counts(spark, root)
    vocab = feat.vocabulary(c.where(F.col(LABEL).isNotNull()), STRING_COLUMNS)
    width = vocab.agg((F.count(F.lit(1)) + 2).cast("int").alias("n_columns"))
    aligned = feat.align_indicators(c.where(F.col(LABEL).isNull()), STRING_COLUMNS, vocab)
    return aligned.select("report_id", "indicators", "dropped").crossJoin(F.broadcast(width))


# ---------------------------------------------------------------- ridge


def ridge_frames(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training rows with a fold column, test rows): labelled rows with month and year, split 90/10."""
    dated = with_dates(labelled(df)).where(F.col("month").isNotNull() & F.col("year").isNotNull())
    split = random_split(df).select("report_id", "is_test")
    rows = dated.join(split, "report_id").select("report_id", *STRING_COLUMNS, "month", "year", F.col(LABEL).cast("double").alias("label"), LABEL, "is_test")
    fold = F.floor(F.lit(5) * feat.split_unit(43, "report_id")).cast("int")
    return rows.where(~F.col("is_test")).withColumn("fold", fold), rows.where(F.col("is_test"))


def alpha_search(train: DataFrame):
    """(scores per alpha, fitted encoding, per-fold statistics) from one pass over the training rows."""
    return models.ridge_search(train, ALPHAS, "fold", ["month", "year"], STRING_COLUMNS, "label")


def ridge_alpha_search(spark: SparkSession, root: str) -> DataFrame:
    """Mean five-fold R^2 per ridge penalty, and the chosen penalty."""
    train, _ = ridge_frames(counts(spark, root))
    scores, _, _ = alpha_search(train)
    best = models.choose_best(scores)
    return spark.createDataFrame([(float(a), float(r), a == best) for a, r in scores], "alpha double, mean_r2 double, chosen boolean")


def fit_ridge_forecast(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame, str]:
    """Search the penalty, refit on all training rows, save the model with its encoding.
    Returns (model, holdout predictions, saved model path)."""
    train, test = ridge_frames(counts(spark, root))
    scores, encoding, per_fold = alpha_search(train)
    model = models.refit_ridge(encoding, per_fold, models.choose_best(scores), "label")
    path = scratch_path(spark, "ridge-model")
    model.write().overwrite().save(path)
    preds = model.transform(test).select("report_id", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"))
    return model, preds, path


def breach_ridge_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Holdout rows with actual and predicted counts from the refitted ridge model."""
    predictions = materialize(fit_ridge_forecast(spark, root)[1], "ridge-holdout")
    log.info("ridge forecast on its holdout rows: %s", models.regression_metrics(predictions, "actual", "predicted").first())
    return predictions


def ridge_holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, MSE and R^2 of the ridge forecast on its holdout rows."""
    return models.regression_metrics(breach_ridge_forecast(spark, root), "actual", "predicted")


def forecast_head_rows(spark: SparkSession, root: str) -> DataFrame:
    """The ten holdout rows with the smallest report ids, predictions rounded half-even to 2 places."""
    preds = breach_ridge_forecast(spark, root)
    return preds.orderBy("report_id").limit(10).select("report_id", "actual", F.bround("predicted", 2).alias("predicted"))


def to_count(prediction, clamp: bool = True):
    """floor(prediction) - 1, optionally not below 0; null stays null."""
    c = F.floor(prediction).cast("long") - F.lit(1)
    return F.when(c.isNotNull(), F.greatest(c, F.lit(0))) if clamp else c  # greatest() alone would skip the null


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Model value per row; null when month or year is missing."""
    out = model.transform(rows)
    ok = F.col("month").isNotNull() & F.col("year").isNotNull()
    return out.withColumn("prediction", F.when(ok & ~F.isnan("prediction"), F.col("prediction")))


def breach_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the months without counts with the saved ridge model; attach predictions and counts."""
    _, _, path = fit_ridge_forecast(spark, root)
    model = PipelineModel.load(path)
    rows = with_dates(counts(spark, root).where(F.col(LABEL).isNull()))
    scored = score_rows(model, rows)
    out = scored.select(
        "report_id", *STRING_COLUMNS, "breach_month_end_date", "prediction", to_count(F.col("prediction")).alias("predicted_count")
    )
    out = materialize(out, "scored")
    log.info("predicted victims in all scored months: %d", scoring_total(out))
    return out


def scoring_total(scored: DataFrame) -> int:
    """Sum of predicted counts over the scored rows."""
    return scored.agg(F.sum("predicted_count")).first()[0] or 0


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Scores from the fitted model and from the same model reloaded in a separate session."""
    model, _, path = fit_ridge_forecast(spark, root)
    rows = with_dates(counts(spark, root).where(F.col(LABEL).isNull())).where(F.col("month").isNotNull()).distinct()
    before = score_rows(model, rows).select("report_id", F.col("prediction").alias("before"))
    # a separate session (own SQL state, shared cluster) loads the saved model and scores again
    other = spark.newSession()
    reloaded = PipelineModel.load(path)
    rows2 = with_dates(read_table(other, root, "breach_counts").where(F.col(LABEL).isNull())).where(F.col("month").isNotNull()).distinct()
    after_path = scratch_path(spark, "rescored")
    score_rows(reloaded, rows2).select("report_id", F.col("prediction").alias("after")).write.mode("overwrite").parquet(after_path)
    after = spark.read.parquet(after_path)
    return before.join(after, "report_id").select("report_id", "before", "after")


# ---------------------------------------------------------------- other models


def mae_affine_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-absolute-error line of count against month index on the earliest 80 %, predicting the rest."""
    split = ordered_split(counts(spark, root)).withColumn("t", (F.col("year") * 12 + F.col("month")).cast("int"))
    a, b = models.lad_line(split.where("is_train"), "t", LABEL)
    test = split.where(~F.col("is_train")).select("report_id", "t", F.col(LABEL).alias("actual"), (F.lit(a) * F.col("t") + F.lit(b)).alias("predicted"))
    mae = test.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae_test"))
    return test.crossJoin(F.broadcast(mae))


MISSING_SECTOR_CODE = -1


def forest_frames(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (with a fold) and test rows for the forest; a missing sector is coded -1,
    a value of its own that trees can split on."""
    dict_ = sector_dictionary(df)
    rows = feat.label_encode(with_dates(labelled(df)), "sector", dict_, "sector_code").where(F.col("month").isNotNull())
    rows = rows.withColumn("sector_code", F.coalesce(F.col("sector_code"), F.lit(MISSING_SECTOR_CODE)))
    split = random_split(df, 42, 0.2).select("report_id", "is_test")
    rows = rows.join(split, "report_id").withColumn("label", F.col(LABEL).cast("double"))
    fold = F.floor(F.lit(5) * feat.split_unit(43, "report_id")).cast("int")
    return rows.where(~F.col("is_test")).withColumn("fold", fold), rows.where(F.col("is_test"))


FOREST_FEATURES = ["month", "year", "sector_code"]


def breach_forest_forecast(spark: SparkSession, root: str, max_depth: int = 5, min_leaf: int = 1) -> DataFrame:
    """100-tree forest on month, year and sector code; holdout predictions and counts as floor minus one."""
    train, test = forest_frames(counts(spark, root))
    model = models.fit_forest(train, FOREST_FEATURES, "label", max_depth, min_leaf)
    out = model.transform(test)
    return out.select("report_id", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"), to_count(F.col("prediction"), clamp=False).alias("predicted_count"))


def in_large_tasks(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about FOREST_TASK_ROWS."""
    return rows.coalesce(max(1, math.ceil(rows.count() / FOREST_TASK_ROWS)))


def forest_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold mean squared error per (depth, minimum leaf size); the best point is refitted on all training rows."""
    train, test = forest_frames(counts(spark, root))
    train = train.cache()
    data = in_large_tasks(train)
    mse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="mse")

    def point(depth, leaf):
        def run():
            vals = []
            for f in range(5):
                m = models.fit_forest(data.where(F.col("fold") != f), FOREST_FEATURES, "label", depth, leaf)
                vals.append(mse.evaluate(m.transform(data.where(F.col("fold") == f))))
            return (depth, leaf), sum(vals) / len(vals)

        return run

    scores = run_parallel([point(d, l) for d in FOREST_DEPTHS for l in FOREST_MIN_LEAF], FOREST_FITS)
    best = sorted(scores, key=lambda t: (t[1], t[0]))[0][0]
    refit = models.fit_forest(data, FOREST_FEATURES, "label", *best)
    test_mse = mse.evaluate(refit.transform(test)) if test.take(1) else None
    train.unpersist()
    rows = [(d, l, float(s), (d, l) == best, float(test_mse) if (d, l) == best and test_mse is not None and not math.isnan(test_mse) else None) for (d, l), s in scores]
    return spark.createDataFrame(rows, "max_depth int, min_leaf int, mean_mse double, chosen boolean, holdout_mse double")


def breach_mlp_forecast(spark: SparkSession, root: str, epochs: int = 500, rounds: int = 10) -> DataFrame:
    """Neural regression of counts on min-max scaled month, year and sector code (80/20 split);
    holdout predictions and counts rounded half-even."""
    from tidewater.ml import mlp

    c = counts(spark, root)
    rows = feat.label_encode(with_dates(labelled(c)), "sector", sector_dictionary(c), "sector_code").where(F.col("month").isNotNull())
    rows = rows.join(random_split(c, 42, 0.2).select("report_id", "is_test"), "report_id")
    cols = ["month", "year", "sector_code"]
    stats = feat.minmax_fit(rows.where(~F.col("is_test")), cols)
    scaled = feat.minmax_apply(rows, stats, cols)
    feats = [f"{c_}_s" for c_ in cols]
    params = mlp.train(scaled.where(~F.col("is_test")), "report_id", feats, LABEL, epochs=epochs, rounds=rounds)
    preds = mlp.score(scaled.where(F.col("is_test")).select("report_id", LABEL, *feats), params, feats)
    return preds.select(
        "report_id",
        F.col(LABEL).alias("actual"),
        F.col("prediction").alias("predicted"),
        F.bround("prediction", 0).cast("long").alias("predicted_count"),
    )


# ---------------------------------------------------------------- SQL statements of the same results

_LABELLED = "(SELECT DISTINCT ON (report_id) * FROM breach_counts WHERE count_victims IS NOT NULL)"

BREACH_DATE_FEATURES_SQL = """
SELECT report_id, sector, country, group_name, count_victims,
       month(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d'))::INTEGER AS month,
       year(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d'))::INTEGER AS year
FROM breach_counts
"""

SECTOR_LABEL_ENCODE_SQL = """
WITH d AS (SELECT sector, (row_number() OVER (ORDER BY sector COLLATE "C") - 1)::INTEGER AS code
           FROM (SELECT DISTINCT sector FROM breach_counts WHERE count_victims IS NOT NULL AND sector IS NOT NULL))
SELECT b.report_id, b.sector,
       CASE WHEN b.sector IS NULL THEN NULL ELSE coalesce(d.code, (SELECT count(*) FROM d))::INTEGER END AS sector_code
FROM breach_counts b LEFT JOIN d ON d.sector = b.sector
"""

BREACH_ONE_HOT_SQL = """
WITH names AS (SELECT report_id, list_sort(list_filter([
    CASE WHEN sector IS NOT NULL THEN 'sector_' || sector END,
    CASE WHEN country IS NOT NULL THEN 'country_' || country END,
    CASE WHEN group_name IS NOT NULL THEN 'group_name_' || group_name END], lambda x: x IS NOT NULL)) AS indicators FROM breach_counts),
v AS (SELECT count(DISTINCT n)::INTEGER AS k FROM (SELECT unnest(indicators) AS n FROM names))
SELECT report_id, indicators, v.k AS n_columns FROM names, v
"""

BREACH_RANDOM_SPLIT_SQL = f"""
SELECT report_id, ('0x' || substr(md5('42:' || report_id), 1, 8))::BIGINT / 4294967296.0 AS u,
       ('0x' || substr(md5('42:' || report_id), 1, 8))::BIGINT / 4294967296.0 < 0.1 AS is_test
FROM {_LABELLED}
"""

BREACH_ORDERED_SPLIT_SQL = f"""
WITH r AS (SELECT report_id, TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d')::DATE AS month_end FROM {_LABELLED}
           WHERE TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d') IS NOT NULL)
SELECT report_id, month_end, (row_number() OVER (ORDER BY month_end, report_id) - 1) < floor(0.8 * (SELECT count(*) FROM r)) AS is_train
FROM r
"""

BREACH_MINMAX_SCALE_SQL = """
WITH d AS (SELECT sector, (row_number() OVER (ORDER BY sector COLLATE "C") - 1) AS code
           FROM (SELECT DISTINCT sector FROM breach_counts WHERE count_victims IS NOT NULL AND sector IS NOT NULL)),
r AS (SELECT DISTINCT ON (report_id) b.report_id, b.count_victims,
             month(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d'))::DOUBLE AS m, year(TRY_STRPTIME(breach_month_end_date, '%Y-%m-%d'))::DOUBLE AS y,
             CASE WHEN b.sector IS NULL THEN NULL ELSE coalesce(d.code, (SELECT count(*) FROM d)) END::DOUBLE AS s
      FROM breach_counts b LEFT JOIN d ON d.sector = b.sector),
st AS (SELECT min(m) mn_m, max(m) mx_m, min(y) mn_y, max(y) mx_y, min(s) mn_s, max(s) mx_s FROM r WHERE count_victims IS NOT NULL)
SELECT report_id,
       CASE WHEN m IS NULL THEN NULL WHEN mx_m = mn_m THEN 0 ELSE (m - mn_m) / (mx_m - mn_m) END AS month_s,
       CASE WHEN y IS NULL THEN NULL WHEN mx_y = mn_y THEN 0 ELSE (y - mn_y) / (mx_y - mn_y) END AS year_s,
       CASE WHEN s IS NULL THEN NULL WHEN mx_s = mn_s THEN 0 ELSE (s - mn_s) / (mx_s - mn_s) END AS sector_s
FROM r, st
"""

SCORING_COLUMN_ALIGN_SQL = """
WITH v AS (SELECT DISTINCT n FROM (
    SELECT 'sector_' || sector AS n FROM breach_counts WHERE count_victims IS NOT NULL AND sector IS NOT NULL
    UNION ALL SELECT 'country_' || country FROM breach_counts WHERE count_victims IS NOT NULL AND country IS NOT NULL
    UNION ALL SELECT 'group_name_' || group_name FROM breach_counts WHERE count_victims IS NOT NULL AND group_name IS NOT NULL)),
s AS (SELECT report_id, list_filter([
    CASE WHEN sector IS NOT NULL THEN 'sector_' || sector END,
    CASE WHEN country IS NOT NULL THEN 'country_' || country END,
    CASE WHEN group_name IS NOT NULL THEN 'group_name_' || group_name END], lambda x: x IS NOT NULL) AS own
    FROM breach_counts WHERE count_victims IS NULL),
vl AS (SELECT list(n) AS names, count(*) AS k FROM v)
SELECT report_id, list_sort(list_filter(own, lambda x: list_contains(vl.names, x))) AS indicators,
       list_sort(list_filter(own, lambda x: NOT list_contains(vl.names, x))) AS dropped, (vl.k + 2)::INTEGER AS n_columns
FROM s, vl
"""
