"""Invoice states, balances, payment forecasts and outreach reviews against SQL and small made-up logs."""

import datetime as dt

import duckdb
import pytest
from dunning.operators.drift import monthly_drift
from dunning.operators.receivables import current_invoices, expected_payments, monthly_balances
from dunning.plans import outreach
from dunning.sources.exports import write_features_csv
from dunning.sources.uploads import read_features_csv
LOG = "order_id string, currency string, amount int, invoice_date date, payment_date date"


def test_a_payment_in_any_load_counts_and_rows_without_id_stay(spark):
    day = dt.date(2025, 1, 1)
    rows = [("A", "EUR", 1, day, None), ("A", "EUR", 1, day, day), ("A", None, 9, day, day), (None, "EUR", 2, day, None)]
    log = spark.createDataFrame(rows, LOG)
    found = {tuple(r) for r in current_invoices(log.union(log)).collect()}
    assert found == {("A", "EUR", 1, day, day, 6), (None, "EUR", 2, day, None, 1)}
    assert current_invoices(log.union(log)).count() == 3


def test_balances_carry_over_months_without_invoices(spark):
    invoices = spark.sql(
        "select 'A' order_id, 'EUR' currency, 10.50BD amount, date'2024-12-03' invoice_date, date'2025-03-01' payment_date "
        "union all select 'B', 'EUR', 4.50BD, date'2025-01-31', null union all select 'C', 'EUR', null, date'2025-01-31', null"
    )
    rows = monthly_balances(invoices, dt.date(2025, 1, 1), dt.date(2025, 3, 1)).orderBy("month").collect()
    assert [tuple(map(float, r[2:6])) for r in rows] == [(10.5, 4.5, 0, 15), (15, 0, 0, 15), (15, 0, 10.5, 4.5)]
    assert rows[0].days_sales_outstanding == pytest.approx(15 / 4.5 * 31) and rows[1].days_sales_outstanding is None


def test_forecast_follows_past_delays(spark):
    # Of four invoices, one was paid after 3 days and one after 10; two have waited 5 days.
    invoices = spark.sql(
        "select 'EUR' currency, 8BD amount, date'2025-01-01' invoice_date, date'2025-01-04' payment_date "
        "union all select 'EUR', 8BD, date'2025-01-01', date'2025-01-11' "
        "union all select 'USD', 8BD, date'2025-01-15', null union all select 'USD', null, date'2025-01-15', null"
    )
    rows = expected_payments(invoices, dt.date(2025, 1, 20), 2).orderBy("week_start").collect()
    assert [(r.currency, r.week_start.day) for r in rows] == [("USD", 21), ("USD", 28)]
    assert [r.expected_payments for r in rows] == pytest.approx([2.0, 0.0])  # only one invoice was open at day 10
    assert rows[0].expected_amount == pytest.approx(8.0)


def test_no_drift_between_equal_months(spark):
    rows = spark.sql("select date'2025-01-05' invoice_date, id % 7 amount, if(id % 3 = 0, null, 'x') kind from range(70)")
    found = monthly_drift(rows, rows, ["amount"], ["kind"]).collect()
    assert {(r.feature, r.rows) for r in found} == {("amount", 70), ("kind", 70)}
    assert all(abs(r.drift) < 1e-12 for r in found)
    assert monthly_drift(rows, rows.limit(0), ["amount"], ["kind"]).count() == 0


def test_feature_files_are_cut_and_read_back(spark, scratch):
    # Made-up gateway messages that need quoting.
    rows = spark.sql("select cast(id as string) order_id, concat('\"', id, '\",\n \\\\ ') reason_code from range(25)")
    path = write_features_csv(rows.coalesce(1), f"{scratch}/features", file_rows=10)
    assert sorted(read_features_csv(spark, path).collect()) == sorted(rows.collect())
