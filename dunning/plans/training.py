"""Training jobs: preprocessing statistics, fits, calibration and evaluation.

All statistics come from training rows (invoice_date before 2025-01-01) only;
the test rows (on or after) are used for evaluation.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.operators import metrics as M
from dunning.operators import preprocess as P
from dunning.operators.boosting import fit_boosted, load_boosted, save_boosted, with_boosted_probability
from dunning.operators.model import margin, probability, require_features
from dunning.operators.scan import scratch_path, stable
from dunning.operators.scoring import flag_top_k, rank_by_value, rows_to_score, score_and_flag, score_rows
from dunning.operators.table_model import TableModel, model_terms, with_probability
from dunning.operators.training import fit_calibrated, fit_logistic, fit_sigmoid
from dunning.plans import inputs
from dunning.plans.scoring import SCORED_COLUMNS
from dunning.schema import CAPACITY_K, FEATURE_SCHEMA, LABEL, NUMERIC_FEATURES, REPORT_COLUMNS, TRAIN_CUTOFF
from dunning.sources.exports import write_priority_csv
from dunning.sources.model_store import load_model, save_model


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.training_rows(inputs.features(spark, data_dir))


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature-table column's model role, from its type alone."""
    return spark.createDataFrame(P.feature_roles(FEATURE_SCHEMA), "column_name string, role string, position int")


def numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact training medians of the numeric features; kept is false when a
    feature has no training value."""
    medians = P.numeric_medians(_train(spark, data_dir))
    rows = [(f, medians[f], medians[f] is not None) for f in NUMERIC_FEATURES]
    return spark.createDataFrame(rows, "feature string, median double, kept boolean")


def approx_numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians of the numeric features, for very large training sets."""
    medians = P.approx_numeric_medians(_train(spark, data_dir))
    rows = [(f, medians[f], medians[f] is not None) for f in NUMERIC_FEATURES]
    return spark.createDataFrame(rows, "feature string, median_estimate double, kept boolean")


def standardize_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean and population scale of each kept numeric feature after filling."""
    train = _train(spark, data_dir)
    stats = P.standardize_stats(train, P.numeric_medians(train))
    return spark.createDataFrame([(f, m, s) for f, (m, s) in stats.items()], "feature string, mean double, scale double")


def categorical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent training value of each categorical feature."""
    modes = P.categorical_modes(_train(spark, data_dir))
    return spark.createDataFrame([(f, m, m is not None) for f, m in modes.items()], "feature string, mode string, kept boolean")


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's design positions: numeric features, then one per category value."""
    train = _train(spark, data_dir)
    medians = P.numeric_medians(train)
    return P.vocabulary_positions(train, [f for f in NUMERIC_FEATURES if medians[f] is not None])


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form design (split, row_number, position, value) of train and test
    rows, with training-only statistics."""
    rows = inputs.features(spark, data_dir)
    train, test = inputs.training_rows(rows), inputs.test_rows(rows)
    numbered = P.number_rows(train).withColumn("split", F.lit("train")).unionByName(
        P.number_rows(test).withColumn("split", F.lit("test"))
    )
    return P.design_long(numbered, train)


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights n / (c * rows) of the training rows."""
    weights = P.class_weights(_train(spark, data_dir))
    return spark.createDataFrame(weights, f"{LABEL} int, rows bigint, weight double")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Training rows numbered in training order with their calibration fold."""
    folded = P.stratified_folds(_train(spark, data_dir), k)
    return folded.select("row_number", "order_id", LABEL, "fold")


def fit_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the weighted L2 logistic regression on all training rows."""
    train = _train(spark, data_dir)
    fit = fit_logistic(train)
    terms = {t.feature: t.coefficient for t in fit.members[0].terms}
    positions = P.vocabulary_positions(train, list(terms))
    numbers = spark.createDataFrame([("intercept", None, 0, fit.members[0].intercept)], "feature string, value string, position int, coefficient double")
    numbers = numbers.union(positions.where("value is null").join(spark.createDataFrame(list(terms.items()), "feature string, coefficient double"), "feature"))
    known = fit.coefficients.select("feature", "value", F.get("estimates", F.lit(0)).alias("coefficient"))
    return numbers.union(positions.join(known, ["feature", "value"]))


def fit_sigmoid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt parameters of the delivered model's member 0 on the test rows."""
    model = inputs.fixed_model(spark, data_dir)
    test = inputs.test_rows(inputs.features(spark, data_dir))
    a, b, n = fit_sigmoid(test, margin(model.members[0]))
    return spark.createDataFrame([(n, a, b)], "rows bigint, platt_a double, platt_b double")


def fit_calibrated_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cross-fitted calibrated members as (member_id, term, value, estimate)."""
    return model_terms(fit_calibrated(P.calibration_folds(_train(spark, data_dir), 3))[0])


def train_model(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, cutoff: dt.date = TRAIN_CUTOFF
) -> tuple[TableModel, DataFrame]:
    """Train, calibrate, evaluate and save; returns the calibrated model and
    its metrics (stage, metric, value) on the test rows."""
    rows = inputs.features(spark, data_dir)
    test = inputs.test_rows(rows, cutoff)
    calibrated, base = fit_calibrated(P.calibration_folds(inputs.training_rows(rows, cutoff), 3))

    def evaluate(stage: str, model: TableModel) -> list[tuple[str, str, float]]:
        scored = with_probability(test, model).select(LABEL, "p_recover_30d")
        ap = M.average_precision(scored).first()["average_precision"]
        brier = M.brier_score(scored).first()["brier_score"]
        return [(stage, "average_precision", ap), (stage, "brier_score", brier)]

    with ThreadPoolExecutor(max_workers=2) as pool:
        results = pool.map(lambda item: evaluate(*item), (("uncalibrated", base), ("calibrated", calibrated)))
        metrics = [row for rows in results for row in rows]
    save_model(calibrated, model_dir or scratch_path(spark, "model"))
    return calibrated, spark.createDataFrame(metrics, "stage string, metric string, value double")


RETRAINING_DATES = [dt.date(2025, month, 1) for month in range(1, 10)]


def monthly_retraining(spark: SparkSession, data_dir: str, dates: list[dt.date] = RETRAINING_DATES) -> DataFrame:
    """Whether regular retraining pays: for the month that begins on each date, a
    model trained just before it beside the first date's model, never renewed.

    A model learns from invoices dated before its date, with labels as they stood
    then: an invoice paid later counts as not recovered.
    """
    rows = inputs.features(spark, data_dir)

    def train(day: dt.date) -> TableModel:
        known = F.when(F.col("payment_date") < F.lit(day), F.col(LABEL)).otherwise(0)
        return fit_calibrated(P.calibration_folds(inputs.training_rows(rows, day).withColumn(LABEL, known), 3))[0]

    def quality(test: DataFrame, model: TableModel) -> tuple[float | None, float | None]:
        scored = stable(with_probability(test, model).select(LABEL, "p_recover_30d"), "scored")
        return M.average_precision(scored).first()["average_precision"], M.brier_score(scored).first()["brier_score"]

    frozen = train(dates[0])

    def compare(day: dt.date) -> tuple:
        test = inputs.test_rows(rows, day).where(F.col("invoice_date") <= F.last_day(F.lit(day)))
        old = quality(test, frozen)
        new = old if day == dates[0] else quality(test, train(day))
        return day, inputs.training_rows(rows, day).count(), test.count(), new[0], old[0], new[1], old[1]

    with ThreadPoolExecutor(max_workers=3) as pool:  # one month's small steps leave a cluster idle
        found = list(pool.map(compare, dates))
    measures = [f"{model}_{m} double" for m in ("average_precision", "brier_score") for model in ("retrained", "frozen")]
    return spark.createDataFrame(found, ", ".join(["month date, train_rows bigint, test_rows bigint", *measures]))


def train_boosted_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train boosted trees, save them with their feature list, and predict recovery
    of all test-period invoices with the model as loaded again."""
    rows = inputs.features(spark, data_dir)
    path = model_dir or scratch_path(spark, "boosted")
    save_boosted(fit_boosted(inputs.training_rows(rows)), path)
    scored = with_boosted_probability(inputs.test_rows(rows), load_boosted(spark, path))
    return scored.select("order_id", "invoice_date", LABEL, "p_recover_30d")


def score_with_trained_model(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Train and save the model, load it from its tables as a later run does,
    and score and flag the unpaid invoices with what was loaded. The model as it
    was before saving scores them too (``p_as_trained``), so a difference shows."""
    path = scratch_path(spark, "model")
    trained, _ = train_model(spark, data_dir, path)
    loaded = load_model(spark, path)
    rows = inputs.features(spark, data_dir)
    require_features(rows, loaded)
    rows = stable(with_probability(rows_to_score(rows), trained, "p_as_trained").select(*loaded.features, "order_id", "customer_id", "p_as_trained"), "scored")
    columns = ["order_id", "customer_id", "amount", "p_as_trained", "p_recover_30d", "ev_recovered"]
    ranked = rank_by_value(score_rows(rows, loaded, scope="all").select(*columns))
    return flag_top_k(ranked, k).select(*columns, "priority_flag")


def train_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period average precision and Brier score before and after calibration."""
    return train_model(spark, data_dir)[1]


def retrain_and_score(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Retrain and save the model, then score and flag today's unpaid invoices
    with it and export the report."""
    model, _ = train_model(spark, data_dir)
    scored = score_and_flag(inputs.features(spark, data_dir), model, k, keep=SCORED_COLUMNS)
    write_priority_csv(scored, scratch_path(spark, "exports"))
    return scored.select(*REPORT_COLUMNS, "export_position")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision of the delivered model on every test-period invoice."""
    model = inputs.fixed_model(spark, data_dir)
    test = inputs.test_rows(inputs.features(spark, data_dir))
    return M.average_precision(test.select(F.col(LABEL), probability(model).alias("p_recover_30d")))


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brier score of the delivered model on every test-period invoice."""
    model = inputs.fixed_model(spark, data_dir)
    test = inputs.test_rows(inputs.features(spark, data_dir))
    return M.brier_score(test.select(F.col(LABEL), probability(model).alias("p_recover_30d")))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed recovery in ten bands."""
    model = inputs.fixed_model(spark, data_dir)
    test = inputs.test_rows(inputs.features(spark, data_dir))
    return M.calibration_bins(test.select(F.col(LABEL), probability(model).alias("p_recover_30d")))


def backtest_top_k(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Flag the best K test-period invoices by value and measure lift, AP and Brier."""
    model = inputs.fixed_model(spark, data_dir)
    test = inputs.test_rows(inputs.features(spark, data_dir))
    return M.backtest(score_rows(test, model, scope="all"), k)
