"""What customers owe: one row per invoice, monthly balances and expected payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunning.operators.scan import stable

BALANCE = "decimal(24,2)"


def current_invoices(staged: DataFrame) -> DataFrame:
    """One row per invoice, in its latest payment state.

    Rows with the same order_id are loads of one invoice. The load with the
    latest payment_date is kept unchanged, any date beating NULL; ties go to
    the greater value in the first column that differs. Rows without an
    order_id cannot be matched and are all kept. ``loaded_rows`` counts the
    rows that each kept row stands for.

    Rows are dealt out by order_id before they are compared. Few share one, so
    comparing them earlier would only sort each part of the log in memory once more.
    """
    load = F.struct("payment_date", F.struct(*staged.columns).alias("row"))  # structs compare field by field
    known = (
        staged.where(F.col("order_id").isNotNull())
        .repartition("order_id")
        .groupBy("order_id")
        .agg(F.max(load)["row"].alias("row"), F.count(F.lit(1)).alias("loaded_rows"))
        .select("row.*", "loaded_rows")
    )
    unknown = staged.where(F.col("order_id").isNull()).withColumn("loaded_rows", F.lit(1).cast("bigint"))
    return known.unionByName(unknown)


def monthly_balances(invoices: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Opening balance, billed, collected and closing balance per currency and calendar month.

    An invoice is billed in the month of its date, and collected in that of its
    payment, or of its date if that is later. Undated invoices are left out and
    a missing amount is 0. Every month from ``first_month`` to ``last_month``
    has a row; earlier ones count towards the opening balance.
    days_sales_outstanding is NULL for a month that billed 0 or less.
    """
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("decimal(14,2)")
    nothing = F.lit(0).cast("decimal(14,2)")

    def move(day, billed, collected):
        return F.struct(F.trunc(day, "month").alias("month"), billed.alias("billed"), collected.alias("collected"))

    bill = move(F.col("invoice_date"), amount, nothing)
    payment = move(F.greatest("invoice_date", "payment_date"), nothing, amount)
    moves = F.when(F.col("payment_date").isNull(), F.array(bill)).otherwise(F.array(bill, payment))
    sums = [F.sum(c).cast(BALANCE).alias(c) for c in ("billed", "collected")]
    moved = invoices.where(F.col("invoice_date").isNotNull()).select("currency", F.inline(moves))
    moved = stable(moved.groupBy("currency", "month").agg(*sums), "balances")
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("interval 1 month"))
    calendar = moved.select("currency").distinct().select("currency", F.explode(months).alias("month"))
    monthly = moved.unionByName(calendar, allowMissingColumns=True).groupBy("currency", "month").agg(*sums)
    billed, collected = (F.coalesce(F.col(c), F.lit(0)).cast(BALANCE) for c in ("billed", "collected"))
    until = Window.partitionBy("currency").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    balances = monthly.select("currency", "month", billed.alias("billed"), collected.alias("collected")).withColumn(
        "closing", F.sum(F.col("billed") - F.col("collected")).over(until).cast(BALANCE)
    )
    outstanding = F.col("closing").cast("double") / F.col("billed").cast("double") * F.day(F.last_day("month"))
    return balances.where(F.col("month").between(F.lit(first_month), F.lit(last_month))).select(
        "currency",
        "month",
        (F.col("closing") - F.col("billed") + F.col("collected")).cast(BALANCE).alias("opening"),
        "billed",
        "collected",
        "closing",
        F.when(F.col("billed") > 0, outstanding).alias("days_sales_outstanding"),
    )


def unpaid_share(delays: DataFrame, days: DataFrame) -> DataFrame:
    """The estimated share of invoices still unpaid ``day`` days after their date (Kaplan-Meier).

    ``delays`` has ``days``, ``paid`` (else the invoice was still open after
    that many days) and ``n``, the invoices of that kind; ``days`` names in
    ``day`` further days to estimate. One row per day.
    """
    seen = delays.select(F.col("days").alias("day"), "n", F.when(F.col("paid"), F.col("n")).alias("paid"))
    per_day = (
        seen.unionByName(days.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("paid"), F.lit(0)).alias("paid"))
    )
    # One row per calendar day at most, so these windows stay small at any input size.
    at_risk = F.sum("n").over(Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    kept = F.when(F.col("paid") > 0, 1 - F.col("paid") / F.col("at_risk")).otherwise(1.0)
    until = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("at_risk", at_risk).select("day", F.product(kept).over(until).alias("share"))


def expected_payments(invoices: DataFrame, last_day: dt.date, weeks: int = 13) -> DataFrame:
    """Payments to expect from the unpaid invoices in each week after ``last_day``, per currency.

    Past delays of all currencies give the share of invoices still unpaid
    after any number of days. An invoice that has waited c days is paid in a
    week with the drop of that share over the week, divided by the share at c.
    Undated invoices are left out; a missing amount is 0.
    """
    paid = F.col("payment_date").isNotNull()
    delay = F.greatest(F.datediff("payment_date", "invoice_date"), F.lit(0))
    waited = F.datediff(F.lit(last_day), "invoice_date")
    delays = (
        invoices.where(F.col("invoice_date").isNotNull())
        .groupBy("currency", paid.alias("paid"), F.when(paid, delay).otherwise(waited).alias("days"))
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount"))
    )
    delays = stable(delays, "delays")
    week_ends = F.explode(F.sequence(F.lit(0), F.lit(weeks)))
    unpaid = delays.where(~F.col("paid")).select("currency", "days", "n", "amount", week_ends.alias("week"))
    unpaid = unpaid.withColumn("day", F.col("days") + 7 * F.col("week"))
    shares = unpaid.join(unpaid_share(delays, unpaid.select("day").distinct()), "day")
    by_week = Window.partitionBy("currency", "days").orderBy("week")
    now, before = F.first("share").over(by_week), F.lag("share").over(by_week)
    chance = F.when(now > 0, (before - F.col("share")) / now).otherwise(0.0)
    return (
        shares.withColumn("chance", chance)
        .where(F.col("week") > 0)
        .groupBy("currency", "week")
        .agg(
            F.sum(F.col("n") * F.col("chance")).alias("expected_payments"),
            F.sum(F.col("amount") * F.col("chance")).alias("expected_amount"),
        )
        .select(
            "currency",
            F.date_add(F.lit(last_day), 7 * F.col("week") - 6).alias("week_start"),
            "expected_payments",
            "expected_amount",
        )
    )
