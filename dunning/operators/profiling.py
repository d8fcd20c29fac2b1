"""Exploratory profiling of the feature table and monthly recovery tracking.

Every statistic is one aggregation (with map-side partial aggregation) over
the whole table; only results of bounded size (one row per column, value or
month) reach the driver or a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.operators.preprocess import split_column, training_order
from dunning.operators.quantiles import approx_quantiles, exact_quantiles
from dunning.schema import CATEGORICAL_FEATURES, LABEL, NUMERIC_FEATURES, TRAIN_CUTOFF, type_name


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: column_name, data_type, ordinal, n_rows, n_columns."""
    n_rows = df.count()
    rows = [(f.name, type_name(f.dataType), i + 1, n_rows, len(df.columns)) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, ordinal int, n_rows bigint, n_columns int"
    )


def _position(order_cols, n: int | None = None):
    """Number a small (bounded) frame in ``order_cols`` order."""
    return F.row_number().over(Window.orderBy(*order_cols)).cast("int")


def null_fractions(df: DataFrame, n: int = 10) -> DataFrame:
    """The n columns with the largest share of NULLs (ties by name), positioned."""
    fractions = df.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in df.columns])
    long = fractions.unpivot([], df.columns, "column_name", "null_fraction")
    order = [F.col("null_fraction").desc(), F.col("column_name").asc()]
    return long.orderBy(*order).limit(n).withColumn("position", _position(order))


def split_summary(df: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Rows and positive-label rate of each side of the cutoff; both sides
    always appear (NULL rate when empty)."""
    sides = df.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    counts = (
        df.select(split_column(cutoff).alias("split"), F.col(LABEL).cast("double").alias("y"))
        .where(F.col("split").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("y").alias("positive_rate"))
    )
    joined = sides.join(F.broadcast(counts), "split", "left")
    return joined.select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"), "positive_rate")


def describe_numeric(df: DataFrame, col: str = "amount") -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max."""
    x = F.col(col).cast("double")
    basic = df.agg(
        F.count(x).cast("bigint").alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    ).first()
    q = exact_quantiles(df, [col], [0.25, 0.5, 0.75])[col]
    std = basic["std"] if basic["count"] >= 2 else None
    row = (basic["count"], basic["mean"], std, basic["min"], q[0.25], q[0.5], q[0.75], basic["max"])
    return df.sparkSession.createDataFrame(
        [row], "count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
    )


def value_counts(df: DataFrame, col: str, n: int | None = None) -> DataFrame:
    """Rows per non-NULL value, most frequent first (ties by value), positioned;
    with ``n`` only the first n."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    order = [F.col("rows").desc(), F.col(col).asc()]
    ranked = counts.orderBy(*order)
    if n is not None:
        ranked = ranked.limit(n)
    return ranked.withColumn("position", _position(order))


def label_correlations(df: DataFrame, features: list[str] = NUMERIC_FEATURES, label: str = LABEL) -> DataFrame:
    """Pearson r of each feature (and the label itself) with the label over
    pairwise-complete rows; NULL for fewer than two rows or a constant side.
    Positioned by r ascending, NULLs last, ties by name."""
    y = F.col(label).cast("double")
    cols = list(features) + [label]
    parts = []
    for c in cols:
        x = F.col(c).cast("double")
        parts += [
            F.regr_sxy(y, x).alias(f"sxy_{c}"),
            F.regr_sxx(y, x).alias(f"sxx_{c}"),
            F.regr_syy(y, x).alias(f"syy_{c}"),
        ]
    row = df.agg(*parts).first()
    out = []
    for c in cols:
        sxy, sxx, syy = row[f"sxy_{c}"], row[f"sxx_{c}"], row[f"syy_{c}"]
        r = sxy / (sxx * syy) ** 0.5 if sxx and syy and sxx > 0 and syy > 0 else None
        out.append((c, r))
    frame = df.sparkSession.createDataFrame(out, "feature string, correlation double")
    order = [F.col("correlation").asc_nulls_last(), F.col("feature").asc()]
    return frame.withColumn("position", _position(order))


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows in training order, with position 1..n (bounded top-n)."""
    order = training_order()
    return df.orderBy(*order).limit(n).withColumn("position", _position(order))


def label_rate_by_category(df: DataFrame, features: list[str] = CATEGORICAL_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows and mean label per value of each categorical feature (NULL is a value)."""
    long = df.select(F.col(label).cast("double").alias("_y"), *features).unpivot(["_y"], features, "feature", "value")
    return long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("_y").alias("label_rate")
    )


def monthly_recovery(staged: DataFrame) -> DataFrame:
    """Per invoice month (its first day): invoices, recovered, unpaid and
    recovery_rate; rows without an invoice date are left out."""
    return (
        staged.where(F.col("invoice_date").isNotNull())
        .groupBy(F.trunc("invoice_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("invoices"),
            F.count_if(F.col(LABEL)).cast("bigint").alias("recovered"),
            F.count_if(F.col("payment_date").isNull()).cast("bigint").alias("unpaid"),
        )
        .withColumn("recovery_rate", F.col("recovered") / F.col("invoices"))
    )


def customer_summary(staged: DataFrame) -> DataFrame:
    """Per customer (exact id; rows without one are not an account): invoices,
    30-day recoveries and their rate, gateway successes (exactly 'success'),
    unpaid invoices and their amount, first and last invoice date. One
    aggregation with map-side partial aggregation, so a customer holding a
    large share of the log costs no more than any other."""
    unpaid = F.col("payment_date").isNull()
    return (
        staged.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("invoices"),
            F.count_if(F.col(LABEL)).cast("bigint").alias("recovered"),
            F.count_if(F.col("result_status") == "success").cast("bigint").alias("successes"),
            F.count_if(unpaid).cast("bigint").alias("unpaid"),
            F.coalesce(F.sum(F.when(unpaid, F.col("amount"))), F.lit(0)).cast("double").alias("unpaid_amount"),
            F.min("invoice_date").alias("first_invoice"),
            F.max("invoice_date").alias("last_invoice"),
        )
        .withColumn("recovery_rate", F.col("recovered") / F.col("invoices"))
        .select(
            "customer_id", "invoices", "recovered", "recovery_rate", "successes", "unpaid", "unpaid_amount",
            "first_invoice", "last_invoice",
        )
    )


def approx_amount_quantiles(df: DataFrame, probs: list[float], col: str = "amount", accuracy: int = 10_000) -> DataFrame:
    """Sketch quantiles of a column: each estimate is a real value within
    n / accuracy ranks of the requested probability."""
    est = approx_quantiles(df, [col], probs, accuracy)[col]
    return df.sparkSession.createDataFrame(list(zip(probs, est)), "probability double, amount_estimate double")
