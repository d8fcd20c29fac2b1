"""The exploratory report of the feature table, as separate jobs and as one report."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.operators import profiling as R
from dunning.plans import inputs

APPROX_PROBABILITIES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and each column's type."""
    return R.table_profile(inputs.features(spark, data_dir))


def null_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten columns with the largest share of missing values."""
    return R.null_fractions(inputs.features(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and positive-label rate of the train and test periods."""
    return R.split_summary(inputs.features(spark, data_dir))


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of training amounts."""
    return R.describe_numeric(inputs.training_rows(inputs.features(spark, data_dir)), "amount")


def amount_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training invoices per amount bucket, most frequent first."""
    train = inputs.training_rows(inputs.features(spark, data_dir))
    return R.value_counts(train, "amount_bucket")


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent payment providers in training."""
    train = inputs.training_rows(inputs.features(spark, data_dir))
    return R.value_counts(train, "provider", 10)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric feature with the label in training."""
    return R.label_correlations(inputs.training_rows(inputs.features(spark, data_dir)))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten feature rows in a reproducible order."""
    return R.preview(inputs.features(spark, data_dir), 10)


def label_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery rate per value of each categorical feature in training."""
    return R.label_rate_by_category(inputs.training_rows(inputs.features(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap training amount quantiles within a 0.0001 rank error."""
    train = inputs.training_rows(inputs.features(spark, data_dir))
    return R.approx_amount_quantiles(train, APPROX_PROBABILITIES)


def _long(section: str, df: DataFrame, key: str) -> DataFrame:
    """One report section as (section, item, name, value) text rows."""
    others = [c for c in df.columns if c != key]
    casted = df.select(F.col(key).cast("string").alias("item"), *[F.col(c).cast("string").alias(c) for c in others])
    return casted.unpivot(["item"], others, "name", "value").select(F.lit(section).alias("section"), "item", "name", "value")


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploratory report in long form (section, item, name, value):
    overview, gaps, split balance, amount statistics, bucket and provider
    counts, correlations and a preview."""
    rows = inputs.features(spark, data_dir)
    train = inputs.training_rows(rows)
    sections = [
        ("overview", lambda: R.table_profile(rows), "column_name"),
        ("null_fractions", lambda: R.null_fractions(rows), "column_name"),
        ("split_summary", lambda: R.split_summary(rows), "split"),
        ("describe_amount", lambda: R.describe_numeric(train, "amount").withColumn("stat", F.lit("amount")), "stat"),
        ("amount_bucket_counts", lambda: R.value_counts(train, "amount_bucket"), "amount_bucket"),
        ("top_providers", lambda: R.value_counts(train, "provider", 10), "provider"),
        ("label_correlations", lambda: R.label_correlations(train), "feature"),
        ("preview", lambda: R.preview(rows, 5), "position"),
    ]
    # Sections are independent; those that compute while being built
    # (counts, quantiles, correlations) run as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(sections)) as pool:
        parts = list(pool.map(lambda s: _long(s[0], s[1](), s[2]), sections))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
