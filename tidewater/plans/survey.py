"""Farm-survey classification jobs.

Preparation: drop uninformative and private columns, code string answers by
first appearance, binarize the 1-5 consent answer (4 and above is positive),
z-score every feature with the population deviation and fill gaps with the
mean.  Model: L2 logistic regression with C = 1 (exact Newton fits, the five fold
models together), evaluated by out-of-fold predictions from five folds
stratified by label.  ``*_SQL`` constants state the
deterministic steps in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml import features as feat
from tidewater.ml import logistic
from tidewater.operators.positions import position_in_group
from tidewater.operators.relational import drop_columns_matching
from tidewater.session import materialize, scratch_path
from tidewater.sources import files
from tidewater.sources.tables import read_table

# Columns removed before modelling: an exact list, then any column whose name contains one of the stems.
DROP_EXACT = ["info_gew", "info_resul", "interviewtime", "id", "date"]
DROP_CONTAINS = ["net_name", "legum", "conc", "add", "lact", "breed", "covman", "comp", "drag", "cov", "plow", "solar", "biog", "ecodr"]

LABEL_SOURCE = "cons_general"
POSITIVE_FROM = 4.0
N_FOLDS = 5


def survey(spark: SparkSession, root: str) -> DataFrame:
    """Farm-survey interviews as landed."""
    return read_table(spark, root, "survey")


def pruned(df: DataFrame) -> DataFrame:
    """The survey without the dropped columns."""
    return drop_columns_matching(df, DROP_EXACT, DROP_CONTAINS)


def string_columns(df: DataFrame) -> list[str]:
    """String answers that remain after pruning."""
    p = pruned(df)
    return [f.name for f in p.schema.fields if f.dataType.typeName() == "string"]


def feature_columns(df: DataFrame) -> list[str]:
    """Model features: the pruned columns except the consent answer."""
    return [c for c in pruned(df).columns if c != LABEL_SOURCE]


def survey_column_prune(spark: SparkSession, root: str) -> DataFrame:
    """The survey without the dropped columns, values unchanged."""
    return pruned(survey(spark, root))


def factorized(df: DataFrame) -> DataFrame:
    """The survey with every string answer replaced by its first-appearance code."""
    return feat.first_appearance_codes(df, "id", string_columns(df))


def survey_factorize(spark: SparkSession, root: str) -> DataFrame:
    """Each string answer coded by order of first appearance (ascending id); -1 for missing."""
    s = survey(spark, root)
    return factorized(s).select("id", *string_columns(s))


def labels(df: DataFrame) -> DataFrame:
    """id, the consent answer and its binary label."""
    return df.select("id", LABEL_SOURCE, feat.binarize(LABEL_SOURCE, POSITIVE_FROM).alias("label"))


def survey_label_binarize(spark: SparkSession, root: str) -> DataFrame:
    """The 1-5 consent answer as a binary label: 4 and above is 1."""
    return labels(survey(spark, root))


def encoded_features(df: DataFrame) -> DataFrame:
    """id, label and the feature columns with string answers replaced by their codes (labelled rows only)."""
    coded = factorized(df).withColumn("label", feat.binarize(LABEL_SOURCE, POSITIVE_FROM)).where(F.col("label").isNotNull())
    return materialize(coded.select("id", "label", *feature_columns(df)), "survey-encoded")


def standardized(df: DataFrame) -> DataFrame:
    """Labelled rows with population z-scores of every feature."""
    enc = encoded_features(df)
    cols = feature_columns(df)
    stats = feat.standardize_fit(enc, cols)
    return feat.standardize_apply(enc, stats, cols, keep=["id", "label"])


def survey_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Population z-scores of every feature over the labelled rows; missing stays null."""
    return standardized(survey(spark, root)).drop("label")


def prepared(df: DataFrame) -> DataFrame:
    """Standardized features with gaps filled by the column mean, plus the label."""
    return feat.impute_mean(standardized(df), feature_columns(df), keep=["id", "label"])


def survey_impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Standardized features with gaps filled by the column mean."""
    return prepared(survey(spark, root)).drop("label")


def survey_logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and intercept of the L2 logistic regression (C = 1) on all prepared rows."""
    s = survey(spark, root)
    cols = feature_columns(s)
    weights, intercept = logistic.fit_many(prepared(s), cols, "label")[-1]
    rows = [(c, float(w)) for c, w in zip(cols, weights)] + [("(intercept)", intercept)]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def out_of_fold(df: DataFrame) -> DataFrame:
    """id, label, fold (rank by id within label, mod 5) and the prediction of the model fitted on the other folds.

    The five fold models are fitted together (one pass over the rows per Newton
    iteration); predictions are one projection choosing each row's fold model.
    """
    data = prepared(df)
    ranked = position_in_group(data, ["label"], ["id"], "_rank").withColumn("fold", (F.col("_rank") % N_FOLDS).cast("int")).drop("_rank")
    cols = feature_columns(df)
    fits = logistic.fit_many(ranked, cols, "label", fold="fold", models=list(range(N_FOLDS)))
    score = None
    for f in range(N_FOLDS):
        w, b = fits[f]
        term = logistic.decision(cols, w, b)
        score = F.when(F.col("fold") == f, term) if score is None else score.when(F.col("fold") == f, term)
    out = ranked.select("id", F.col("label").cast("int").alias("label"), "fold", (score > 0).cast("int").alias("predicted"))
    path = scratch_path(df.sparkSession, "survey-oof")
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def survey_cross_val_predict(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-fold logistic predictions from five folds stratified by label."""
    return out_of_fold(survey(spark, root))


def binary_metrics(pred: DataFrame) -> DataFrame:
    """n, accuracy, specificity tn/(tn+fp) and sensitivity tp/(tp+fn); null when a denominator is 0."""
    t, p = F.col("label"), F.col("predicted")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(t == p).alias("_ok"),
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
    )
    return agg.select(
        "n",
        F.try_divide(F.col("_ok").cast("double"), F.col("n")).alias("accuracy"),
        F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp")).alias("specificity"),
        F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")).alias("sensitivity"),
    )


def survey_binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, specificity and sensitivity of the out-of-fold predictions."""
    return binary_metrics(survey_cross_val_predict(spark, root))


def region_accuracy(pred: DataFrame, raw: DataFrame) -> DataFrame:
    """Rows and share of correct predictions per region as given."""
    joined = pred.join(raw.select("id", "region"), "id")
    return joined.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")
    )


def survey_region_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct out-of-fold predictions per region."""
    s = survey(spark, root)
    return region_accuracy(out_of_fold(s), s)


def confusion_matrix(pred: DataFrame, classes=(0, 1)) -> DataFrame:
    """(target, predicted, count) over every pair of classes, zero cells included."""
    spark = pred.sparkSession
    cells = spark.createDataFrame([(t, p) for t in classes for p in classes], "target int, predicted int")
    counts = pred.groupBy(F.col("label").alias("target"), "predicted").agg(F.count(F.lit(1)).alias("count"))
    return cells.join(counts, ["target", "predicted"], "left").select("target", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def survey_classification(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole classifier run; returns the confusion matrix.

    The prepared table, the matrix and the reports (accuracy, specificity and
    sensitivity; accuracy by region) are written as CSV.
    """
    s = survey(spark, root)
    work = out or scratch_path(spark, "survey-classification")
    files.write_csv(prepared(s), f"{work}/processed")
    pred = out_of_fold(s)
    matrix = confusion_matrix(pred)
    files.write_csv(matrix, f"{work}/confusion", header=False)
    files.write_csv(binary_metrics(pred), f"{work}/metrics")
    files.write_csv(region_accuracy(pred, s), f"{work}/regions")
    return files.read_csv(spark, f"{work}/confusion", matrix.schema, header=False)


# ---------------------------------------------------------------- SQL statements of the same results

SURVEY_COLUMN_PRUNE_SQL = """
SELECT region, cons_general, farm_size_ha, herd_size, age, years_farming, education, organic, income_band,
       employees, tractor_count, soil_quality, water_source, milk_yield, internet_use, comments FROM survey
"""

_FACT_COLS = ["region", "education", "organic", "income_band", "water_source", "internet_use", "comments"]


def _factorize_sql() -> str:
    parts = []
    for c in _FACT_COLS:
        parts.append(
            f"""coalesce((SELECT code FROM (SELECT {c} AS v, row_number() OVER (ORDER BY min(id)) - 1 AS code
                 FROM survey WHERE {c} IS NOT NULL GROUP BY {c}) d WHERE d.v = s.{c}), -1)::INTEGER AS {c}"""
        )
    return "SELECT id, " + ",\n".join(parts) + " FROM survey s"


SURVEY_FACTORIZE_SQL = _factorize_sql()

SURVEY_LABEL_BINARIZE_SQL = """
SELECT id, cons_general, CASE WHEN cons_general IS NULL OR isnan(cons_general) THEN NULL
                              WHEN cons_general >= 4 THEN 1 ELSE 0 END::INTEGER AS label FROM survey
"""

_FEATURES = ["region", "farm_size_ha", "herd_size", "age", "years_farming", "education", "organic", "income_band",
             "employees", "tractor_count", "soil_quality", "water_source", "milk_yield", "internet_use", "comments"]
_DOUBLE_FEATURES = ["farm_size_ha", "milk_yield"]


def _feature_sql(c: str) -> str:
    if c in _FACT_COLS:
        return f"f.{c}::DOUBLE AS {c}"
    if c in _DOUBLE_FEATURES:
        return f"CASE WHEN isnan(s.{c}) THEN NULL ELSE s.{c} END AS {c}"
    return f"s.{c}::DOUBLE AS {c}"


_ENCODED_SQL = f"""
WITH f AS ({SURVEY_FACTORIZE_SQL}),
x AS (SELECT s.id, {', '.join(_feature_sql(c) for c in _FEATURES)}
      FROM survey s JOIN f ON f.id = s.id
      WHERE s.cons_general IS NOT NULL AND NOT isnan(s.cons_general))
"""

SURVEY_STANDARDIZE_SQL = _ENCODED_SQL + "SELECT id, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}"
    for c in _FEATURES
) + " FROM x"

SURVEY_IMPUTE_MEAN_SQL = f"WITH z AS ({SURVEY_STANDARDIZE_SQL}) SELECT id, " + ", ".join(
    f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in _FEATURES
) + " FROM z"
