"""Jobs on what customers owe, from the payment log of a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import receivables as R
from dunning.operators import snapshots
from dunning.operators.payment_chances import prioritise_open_invoices as prioritise
from dunning.plans import inputs
from dunning.plans.oracles import STAGING_SQL
from dunning.schema import EXTRACTED_AT

FIRST_MONTH = dt.date(2022, 1, 1)
LAST_DAY = EXTRACTED_AT.date() - dt.timedelta(days=1)
SNAPSHOT_DATES = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(1, 46)]


def current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per invoice in its latest payment state, so that paid invoices
    leave the outreach and no amount counts twice."""
    return R.current_invoices(inputs.staged_transactions(spark, data_dir))


def receivables_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, billed, collected, closing balance and days sales
    outstanding per month and currency."""
    return R.monthly_balances(current_invoices(spark, data_dir), FIRST_MONTH, LAST_DAY.replace(day=1))


def open_invoice_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices were open at the start of each month from February 2022 to
    October 2025, what was known of them, and whether payment followed."""
    return snapshots.open_invoice_snapshots(current_invoices(spark, data_dir), SNAPSHOT_DATES, LAST_DAY)


def prioritise_open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which invoices open on the first of September and of October 2025 to chase:
    their chance of being paid in the next 30 days at their present age."""
    return prioritise(open_invoice_snapshots(spark, data_dir), [dt.date(2025, 9, 1), dt.date(2025, 10, 1)])


def forecast_weekly_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the unpaid invoices will be paid in each of the next 13
    weeks, per currency, judged by past payment delays."""
    return R.expected_payments(current_invoices(spark, data_dir), LAST_DAY)


_LOADS = (
    "payment_date, order_id, customer_id, provider, payment_method, currency, amount, country, device, "
    "transaction_type, result_status, reason_code, auth_ts, capture_ts, retries, chargeback_flag, invoice_date, "
    "label_recovered_30d"
)

CURRENT_INVOICES_SQL = f"""
SELECT * EXCLUDE (place) FROM (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS loaded_rows,
           row_number() OVER (PARTITION BY order_id ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in _LOADS.split(", "))}) AS place
    FROM ({STAGING_SQL}) WHERE order_id IS NOT NULL) WHERE place = 1
UNION ALL SELECT *, 1 FROM ({STAGING_SQL}) WHERE order_id IS NULL
"""

OPEN_INVOICE_SNAPSHOTS_SQL = f"""
WITH invoices AS (SELECT * FROM ({CURRENT_INVOICES_SQL}) WHERE invoice_date IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2022-02-01', DATE '2025-10-01', INTERVAL 1 MONTH))::DATE AS as_of),
known AS (SELECT as_of, customer_id, count(*) AS seen,
                 count(*) FILTER (WHERE payment_date < as_of AND label_recovered_30d) AS recovered
          FROM days JOIN invoices ON invoice_date < as_of GROUP BY ALL)
SELECT as_of, order_id, customer_id, amount, (as_of - invoice_date)::INT AS days_open, seen - 1 AS prior_invoices,
       recovered AS prior_recovered,
       CASE WHEN as_of < DATE '2025-10-01' THEN coalesce(payment_date < as_of + 30, false)::INT END AS paid_next_30d
FROM days JOIN invoices ON invoice_date < as_of AND (payment_date IS NULL OR payment_date >= as_of)
LEFT JOIN known USING (as_of, customer_id)
"""

RECEIVABLES_BY_MONTH_SQL = f"""
WITH dated AS (SELECT currency, coalesce(amount, 0) AS amount, date_trunc('month', invoice_date) AS billed_in,
                      date_trunc('month', greatest(invoice_date, payment_date)) AS collected_in,
                      payment_date IS NOT NULL AS paid
               FROM ({CURRENT_INVOICES_SQL}) WHERE invoice_date IS NOT NULL),
calendar AS (SELECT currency, month FROM (SELECT DISTINCT currency FROM dated),
             (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS month)),
balances AS (
    SELECT c.currency, c.month,
           coalesce(sum(amount) FILTER (WHERE billed_in < month), 0)
             - coalesce(sum(amount) FILTER (WHERE paid AND collected_in < month), 0) AS opening,
           coalesce(sum(amount) FILTER (WHERE billed_in = month), 0) AS billed,
           coalesce(sum(amount) FILTER (WHERE paid AND collected_in = month), 0) AS collected
    FROM calendar c JOIN dated d ON c.currency IS NOT DISTINCT FROM d.currency GROUP BY ALL)
SELECT currency, month::DATE AS month, opening, billed, collected, opening + billed - collected AS closing,
       CASE WHEN billed > 0 THEN (opening + billed - collected)::DOUBLE / billed::DOUBLE * day(last_day(month)) END
         AS days_sales_outstanding
FROM balances
"""

FORECAST_WEEKLY_CASH_SQL = f"""
WITH dated AS MATERIALIZED (SELECT currency, coalesce(amount, 0)::DOUBLE AS amount, payment_date IS NOT NULL AS paid,
                      CASE WHEN payment_date IS NULL THEN DATE '2025-09-30' - invoice_date
                           ELSE greatest(payment_date - invoice_date, 0) END AS days
               FROM ({CURRENT_INVOICES_SQL}) WHERE invoice_date IS NOT NULL),
per_day AS MATERIALIZED (SELECT days AS t, count(*) FILTER (WHERE paid) AS paid,
                                sum(count(*)) OVER (ORDER BY days DESC) AS at_risk FROM dated GROUP BY days),
curve AS MATERIALIZED (SELECT t, product(1 - paid / at_risk) OVER (ORDER BY t) AS s FROM per_day),
waits AS (SELECT currency, days, count(*) AS n, sum(amount) AS amount FROM dated WHERE NOT paid GROUP BY ALL),
ends AS (SELECT *, days + 7 * w AS d FROM waits, (SELECT unnest(range(14)) AS w)),
shares AS (SELECT ends.*, coalesce(s, 1) AS s FROM ends ASOF LEFT JOIN curve ON d >= t),
chances AS (SELECT *, CASE WHEN first(s) OVER c > 0 THEN (lag(s) OVER c - s) / first(s) OVER c ELSE 0 END AS chance
            FROM shares WINDOW c AS (PARTITION BY currency, days ORDER BY w))
SELECT currency, DATE '2025-10-01' + (7 * (w - 1))::INT AS week_start, sum(n * chance) AS expected_payments,
       sum(amount * chance) AS expected_amount
FROM chances WHERE w > 0 GROUP BY ALL
"""
