"""The chance that an open invoice is paid soon, given its age, the customer's record and the amount.

Each of the three is read as a band, so all snapshots of open invoices come down
to counts per combination of bands. The fit costs the same however many there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.operators.scan import stable
from dunning.operators.scoring import flag_top_k, rank_by_value, value
from dunning.schema import CAPACITY_K, RECOVERY_DAYS

# First value of each band but the lowest.
AGE_EDGES = [*range(2, 30, 2), *range(30, 120, 10), *range(120, 241, 20), 365]
RECORD_EDGES = [i / 10 for i in range(1, 10)]
AMOUNT_EDGES = [0.01, 10, 25, 100, 250, 500, 1000, 5000, 100_000]
BANDS = {"age_band": len(AGE_EDGES) + 1, "record_band": len(RECORD_EDGES) + 2, "amount_band": len(AMOUNT_EDGES) + 1}


def _band(x: Column, edges: list[float]) -> Column:
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda edge: edge <= x.cast("double")))


def with_bands(snapshots: DataFrame) -> DataFrame:
    """Add the three bands. Customers without earlier invoices have a band of their
    own; the share recovered of few invoices is drawn towards one third."""
    share = (F.col("prior_recovered") + 1) / (F.col("prior_invoices") + 3)
    known = F.coalesce(F.col("prior_invoices") > 0, F.lit(False))
    return snapshots.withColumns(
        {
            "age_band": _band(F.col("days_open"), AGE_EDGES),
            "record_band": F.when(known, 1 + _band(share, RECORD_EDGES)).otherwise(0),
            "amount_band": F.coalesce(_band(F.coalesce("amount", F.lit(0)), AMOUNT_EDGES), F.lit(0)),
        }
    )


def fit_payment_chances(counts: DataFrame) -> PipelineModel:
    """Logistic regression on the bands. ``counts`` has them, ``paid_next_30d`` and ``n``, the snapshots of that kind."""
    encoded = [f"_{b}" for b in BANDS]
    stages = [
        OneHotEncoder(inputCols=list(BANDS), outputCols=encoded, dropLast=False, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded, outputCol="_bands"),
        LogisticRegression(
            featuresCol="_bands", labelCol="paid_next_30d", weightCol="n", regParam=1e-5, standardization=False,
            predictionCol="_prediction", rawPredictionCol="_raw", probabilityCol="_probability", maxIter=200,
        ),
    ]
    # One row for each band without weight, so that the encoder knows all bands from any data.
    bands = [F.least(F.col("id"), F.lit(size - 1)).cast("int").alias(b) for b, size in BANDS.items()]
    every = counts.sparkSession.range(max(BANDS.values())).select(*bands, F.lit(0).alias("paid_next_30d"), F.lit(0.0).alias("n"))
    known = counts.select(*BANDS, "paid_next_30d", F.col("n").cast("double").alias("n"))
    return Pipeline(stages=stages).fit(known.unionByName(every).coalesce(1))  # as many rows as combinations of bands


def prioritise_open_invoices(
    snapshots: DataFrame, run_dates: list[dt.date], k: int = CAPACITY_K, days: int = RECOVERY_DAYS
) -> DataFrame:
    """For each run date, the chance of each invoice open on it to be paid within
    ``days`` days, its value, and whether it is among the k of most value.

    The model of a run date learns from the snapshots whose days had ended before
    it. ``snapshots`` are those of ``open_invoice_snapshots``. A run date without
    finished snapshots is an error.

    The snapshots are worked out once; the fits and each run date read what was written.
    """
    banded = with_bands(stable(snapshots, "snapshots"))
    counts = banded.where("paid_next_30d is not null").groupBy("as_of", *BANDS, "paid_next_30d").agg(F.count(F.lit(1)).alias("n"))
    counts = stable(counts, "bands")
    flagged = []
    for day in run_dates:
        finished = counts.where(F.date_add("as_of", days) <= F.lit(day)).groupBy(*BANDS, "paid_next_30d").agg(F.sum("n").alias("n"))
        if finished.isEmpty():
            raise ValueError(f"no snapshot had ended before {day}")
        scored = fit_payment_chances(finished).transform(banded.where(F.col("as_of") == F.lit(day)))
        chance = vector_to_array("_probability")[1].alias("p_recover_30d")
        valued = value(scored.select("as_of", "order_id", "customer_id", "amount", chance))
        flagged.append(flag_top_k(rank_by_value(valued), k))
    together = flagged[0]
    for more in flagged[1:]:
        together = together.unionByName(more)
    return together.withColumnRenamed("p_recover_30d", "p_next_30d").select(
        "as_of", "order_id", "customer_id", "amount", "p_next_30d", "ev_recovered", "priority_flag"
    )
