"""Clean spellings, snapshots of open invoices, payment chances and boosted trees on small made-up logs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from dunning.operators.cleaning import IDS, SPELLED, clean_transactions
from dunning.operators.payment_chances import prioritise_open_invoices
from dunning.operators.receivables import current_invoices
from dunning.operators.scoring import rank_customers
from dunning.operators.snapshots import open_invoice_snapshots

DAYS = [dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)]
INVOICES = "order_id string, customer_id string, amount decimal(14,2), invoice_date date, payment_date date, label_recovered_30d boolean"


def test_spellings_are_united_and_stay_so(spark):
    device = ["one_off", "one_off", "One-Off ", " ONE OFF", "b", "B", "-_ ", "", None, " x y"]
    rows = [(f"　{i} ", " ", *[v] * len(SPELLED), "SUCCESS ") for i, v in enumerate(device)]
    log = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [*IDS, *SPELLED, "result_status"]))
    once = clean_transactions(log)
    found = {int(r.order_id): r for r in once.collect()}
    expected = ["one_off"] * 4 + ["B", "B", None, None, None, "x y"]
    assert [found[i].device for i in range(len(device))] == expected == [found[i].provider for i in range(len(device))]
    assert all(r.customer_id is None and r.result_status == "SUCCESS " for r in found.values())
    assert sorted(map(str, clean_transactions(once).collect())) == sorted(map(str, once.collect()))
    assert clean_transactions(log.limit(0)).count() == 0


def test_snapshots_know_only_the_past(spark):
    day = dt.date
    rows = [
        ("A", "c", 1, day(2024, 12, 5), day(2025, 1, 1), True),  # paid on a snapshot's own date: still open then
        ("B", "c", None, day(2024, 12, 31), None, False),
        ("C", "c", 3, day(2025, 1, 1), day(2025, 3, 2), False),
        ("D", None, 4, day(2025, 1, 31), None, False),
        ("E", "c", 5, None, None, False),
    ]
    invoices = spark.createDataFrame([(*r[:2], r[2] and Decimal(r[2]), *r[3:]) for r in rows], INVOICES)
    got = open_invoice_snapshots(invoices, DAYS, day(2025, 3, 2))
    found = sorted((r.as_of.month, r.order_id, r.days_open, r.prior_invoices, r.prior_recovered, r.paid_next_30d) for r in got.collect())
    assert found == [
        (1, "A", 27, 1, 0, 1), (1, "B", 1, 1, 0, 0),
        (2, "B", 32, 2, 1, 0), (2, "C", 31, 2, 1, 1), (2, "D", 1, None, None, 0),
        (3, "B", 60, 2, 1, None), (3, "C", 59, 2, 1, None), (3, "D", 29, None, None, None),
    ]


def test_invoices_are_sorted_only_after_they_are_dealt_out(spark):
    loads = spark.range(9).selectExpr("cast(id % 4 as string) order_id", "cast(null as date) payment_date", "cast(id as string) provider")
    latest = current_invoices(loads)
    assert sorted((r.order_id, r.provider, r.loaded_rows) for r in latest.collect()) == [("0", "8", 3), ("1", "5", 2), ("2", "6", 2), ("3", "7", 2)]
    plan = current_invoices(loads)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(" Sort ") == 1 and plan.index(" Sort ") < plan.index("Exchange")  # a plan lists its last step first


def test_chances_follow_age_and_never_the_future(spark):
    # Of invoices up to 9 days old one half is paid soon, of older ones none.
    past = spark.range(4000).select(
        F.lit(DAYS[0]).alias("as_of"), F.col("id").cast("string").alias("order_id"), F.lit("c").alias("customer_id"),
        F.lit(10).cast("decimal(14,2)").alias("amount"), (F.col("id") % 20).cast("int").alias("days_open"),
        F.lit(0).cast("bigint").alias("prior_invoices"), F.lit(0).cast("bigint").alias("prior_recovered"),
        F.when(F.col("id") % 20 < 10, (F.col("id") / 20).cast("int") % 2).otherwise(0).cast("int").alias("paid_next_30d"),
    )
    now = past.where("order_id < '2'").withColumn("as_of", F.lit(DAYS[1])).withColumn("paid_next_30d", F.lit(1))
    now = now.withColumn("amount", F.when(F.col("order_id") != "0", F.col("amount")))
    got = prioritise_open_invoices(past.union(now), [DAYS[1]], k=7)
    rows = got.join(now.select("order_id", "days_open"), "order_id").collect()
    assert len(rows) == now.count() and sum(r.priority_flag for r in rows) == 7
    assert all(r.p_next_30d == pytest.approx(0.5 if r.days_open < 10 else 0.0, abs=0.02) for r in rows)
    assert [r.ev_recovered for r in rows if r.order_id == "0"] == [0.0]
    with pytest.raises(ValueError):
        prioritise_open_invoices(past, [DAYS[0]])


def test_customers_are_ranked_by_exact_sums(spark):
    rows = [("b", 1.0, 0.105), ("b", 2.0, 0.1), ("a", 5.0, 0.2), ("c", 0.0, 9.0), (None, 9.0, 99.0)]
    scored = spark.createDataFrame(rows, "customer_id string, amount double, ev_recovered double").withColumn("p_recover_30d", F.lit(0.5))
    got = [(r.customer_id, r.invoices, float(r.amount), float(r.ev_recovered), r.call_flag) for r in rank_customers(scored, 2).orderBy("call_rank").collect()]
    assert got == [("c", 1, 0.0, 9.0, 1), ("a", 1, 5.0, 0.2, 1), ("b", 2, 3.0, 0.2, 0)]
