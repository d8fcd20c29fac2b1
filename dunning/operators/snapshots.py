"""Open invoices as they stood on past dates, with what was known then and whether payment followed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from dunning.operators.categories import look_up
from dunning.operators.preprocess import _at_or_below
from dunning.operators.scan import stable
from dunning.schema import LABEL, RECOVERY_DAYS


def customer_records(invoices: DataFrame, n_dates: int) -> DataFrame:
    """One row for each customer_id: an array with, for each date, how many of its
    invoices were dated before it, then, for each date, how many of these had by
    then been paid in time.

    ``invoices`` says in ``first`` at how many of the dates an invoice was still to
    come, and in ``end`` how many were no later than its payment. Invoices are counted
    by these two before a customer's counts meet, so a task holds a few numbers
    for each customer, not two for each date.
    """
    paid = F.when(F.col(LABEL).cast("boolean"), F.greatest("first", "end")).otherwise(n_dates)
    counts = invoices.where("customer_id is not null").groupBy("customer_id", "first", paid.alias("paid")).agg(F.count(F.lit(1)).alias("n"))
    lists = [F.collect_list(F.struct("first", "paid", "n")).alias("counts"), F.sum("n").alias("rows")]

    @F.arrow_udf(ArrayType(LongType()))
    def record(counts: pa.Array) -> pa.Array:
        first, paid, n = (x.to_numpy() for x in counts.flatten().flatten())
        customer = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
        found = np.zeros((2, len(counts), n_dates + 1), np.int64)  # the last place is for what no date saw
        np.add.at(found[0], (customer, first), n)
        np.add.at(found[1], (customer, paid), n)
        sums = np.concatenate(found.cumsum(axis=2)[:, :, :n_dates], axis=1)
        return pa.ListArray.from_arrays(np.arange(0, sums.size + 1, 2 * n_dates, dtype=np.int32), sums.ravel())

    together = counts.repartition("customer_id").groupBy("customer_id").agg(*lists)
    return together.select("customer_id", "rows", record("counts").alias("record"))


def open_invoice_snapshots(
    invoices: DataFrame, dates: list[dt.date], known_until: dt.date, days: int = RECOVERY_DAYS
) -> DataFrame:
    """One row for each date and invoice open on it: dated before it and not paid before it.

    ``invoices`` has one row per invoice. ``prior_invoices`` and
    ``prior_recovered`` count the customer's other invoices as known on the
    date, NULL without a customer. ``paid_next_30d`` says whether payment came
    within ``days`` days, the date included; it is NULL where these days end
    after ``known_until``. Undated invoices are left out.

    An invoice is open on consecutive dates, from number ``first`` to the one before ``end``.
    Customers' records are joined before invoices are multiplied over dates.
    """
    dates, n = sorted(dates), len(dates)
    dated = invoices.where(F.col("invoice_date").isNotNull()).select(
        "order_id",
        "customer_id",
        "amount",
        "invoice_date",
        "payment_date",
        LABEL,
        _at_or_below(dates, F.col("invoice_date"), "date").alias("first"),
        F.when(F.col("payment_date").isNull(), n).otherwise(_at_or_below(dates, F.col("payment_date"), "date")).alias("end"),
    )
    dated = stable(dated, "invoices")
    records = customer_records(dated, n).withColumn("feature", F.lit("customer_id")).withColumnRenamed("customer_id", "value")
    opened = dated.where("first < end").drop(LABEL)
    known = look_up(opened, stable(records, "records"), ["customer_id"], "record", "_", row_bytes=64 + 16 * n)
    at = F.col("at")
    opened = known.withColumn("at", F.explode(F.sequence("first", F.col("end") - 1)))
    opened = opened.withColumn("as_of", F.get(F.lit(dates).cast("array<date>"), at))
    paid = F.coalesce(F.col("payment_date") < F.date_add("as_of", days), F.lit(False)).cast("int")
    return opened.select(
        "as_of",
        "order_id",
        "customer_id",
        "amount",
        F.datediff("as_of", "invoice_date").alias("days_open"),
        (F.get("_customer_id", at) - 1).alias("prior_invoices"),  # an open invoice is itself dated before the date
        F.get("_customer_id", at + n).alias("prior_recovered"),
        F.when(F.date_add("as_of", days - 1) <= F.lit(known_until), paid).alias("paid_next_30d"),
    )
