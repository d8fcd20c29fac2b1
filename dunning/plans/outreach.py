"""Jobs that examine outreach lists: explanations, segments, past dates, and drift of the model's inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import outreach as O
from dunning.operators.drift import monthly_drift
from dunning.operators.history import feature_table
from dunning.operators.scoring import rank_customers, score_rows
from dunning.plans import inputs
from dunning.plans.receivables import CURRENT_INVOICES_SQL, current_invoices
from dunning.plans.oracles import FEATURE_TABLE_SQL, ranked_rows_sql, scored_rows_sql
from dunning.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

REPLAY_DATES = [dt.date(2025, month, 1) for month in range(1, 10)]


def explain_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged invoice, how far gateway status, retries, payment
    history and amount raise or lower its chance of being paid."""
    return O.explain_priorities(inputs.features(spark, data_dir), inputs.fixed_model(spark, data_dir))


def recovery_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day recovery rate beside outreach value per transaction type and
    payment method, to see where the capacity is spent."""
    segment = ["transaction_type", "payment_method"]
    return O.outreach_by_segment(inputs.features(spark, data_dir), inputs.fixed_model(spark, data_dir), segment)


def replay_monthly_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach replayed on the first of each month from January to September
    2025, with how much of the flagged value was paid within 30 days."""
    return O.replay_outreach(inputs.features(spark, data_dir), inputs.fixed_model(spark, data_dir), REPLAY_DATES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each month after the training period has moved from it, per
    model feature, to see when the model needs retraining."""
    rows = inputs.features(spark, data_dir)
    return monthly_drift(inputs.training_rows(rows), inputs.test_rows(rows), NUMERIC_FEATURES, CATEGORICAL_FEATURES)


def plan_customer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers to call, as one call covers all their unpaid invoices:
    each invoice in its latest state, the 500 customers of most value flagged."""
    features = feature_table(current_invoices(spark, data_dir).drop("loaded_rows"))
    return rank_customers(score_rows(features, inputs.fixed_model(spark, data_dir)))


PLAN_CUSTOMER_CALLS_SQL = f"""
{ranked_rows_sql(FEATURE_TABLE_SQL.replace("FROM raw_transactions", f"FROM ({CURRENT_INVOICES_SQL})"))},
customers AS (SELECT customer_id, count(*) AS invoices, sum(amt::DECIMAL(24, 2)) AS amount,
                     sum((round_even(ev * 100, 0) / 100)::DECIMAL(24, 2)) AS ev_recovered
              FROM ranked WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT *, row_number() OVER (ORDER BY ev_recovered DESC, customer_id) AS call_rank, (call_rank <= 500)::INT AS call_flag
FROM customers
"""

RECOVERY_BY_CUSTOMER_SEGMENT_SQL = f"""
{ranked_rows_sql(FEATURE_TABLE_SQL)},
every_row AS (SELECT transaction_type, payment_method, count(*) AS invoices, sum(label_recovered_30d)::BIGINT AS recovered
              FROM ft GROUP BY ALL),
outreach AS (SELECT transaction_type, payment_method, count(*) AS scored_rows,
                    count(*) FILTER (WHERE rnk <= 500) AS flagged_rows, sum(amt) FILTER (WHERE rnk <= 500) AS amount,
                    sum(round_even(ev * 100, 0) / 100) FILTER (WHERE rnk <= 500) AS value
             FROM ranked GROUP BY ALL)
SELECT e.transaction_type, e.payment_method, invoices, recovered, recovered / invoices AS recovery_rate,
       coalesce(scored_rows, 0) AS scored_rows, coalesce(flagged_rows, 0) AS flagged_rows,
       coalesce(amount, 0) AS flagged_amount, coalesce(value, 0) AS flagged_ev
FROM every_row e LEFT JOIN outreach o ON e.transaction_type IS NOT DISTINCT FROM o.transaction_type
                                     AND e.payment_method IS NOT DISTINCT FROM o.payment_method
"""

REPLAY_MONTHLY_OUTREACH_SQL = f"""
WITH {scored_rows_sql(FEATURE_TABLE_SQL)},
opened AS (SELECT d::DATE AS as_of, order_id, payment_date, coalesce(amount, 0)::DOUBLE AS amt,
                  coalesce(amount, 0)::DOUBLE * p AS ev,
                  coalesce(payment_date <= d::DATE + 29, false) AS pays
           FROM predicted, (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS d)
           WHERE invoice_date < d AND (payment_date IS NULL OR payment_date >= d)),
placed AS (SELECT *, row_number() OVER (PARTITION BY as_of ORDER BY ev DESC, order_id ASC NULLS LAST,
                                        payment_date ASC NULLS LAST) <= 500 AS flagged FROM opened)
SELECT as_of, count(*) AS open_rows, count(*) FILTER (WHERE pays) AS open_paid,
       coalesce(sum(amt) FILTER (WHERE pays), 0) AS open_paid_amount, count(*) FILTER (WHERE flagged) AS flagged_rows,
       sum(ev) FILTER (WHERE flagged) AS flagged_ev, count(*) FILTER (WHERE flagged AND pays) AS flagged_paid,
       coalesce(sum(amt) FILTER (WHERE flagged AND pays), 0) AS flagged_paid_amount,
       CASE WHEN open_paid > 0 THEN (flagged_paid / flagged_rows) / (open_paid / open_rows) END AS lift
FROM placed GROUP BY as_of
"""

_MEMBER_CHANCE = """avg(1 / (1 + exp(platt_a * (intercept + w_success * {status} + w_retries * {retries}
    + w_prior_rate * {history} + w_amount * {amount}) + platt_b)))"""
_INPUTS = {
    "status": "CASE WHEN result_status = 'success' THEN 1 ELSE 0 END",
    "retries": "coalesce(retries, fill_retries)",
    "history": "coalesce(customer_prior_success_rate, fill_prior_rate)",
    "amount": "coalesce(amount::DOUBLE, fill_amount)",
}
_FILLS = {"status": "0", "retries": "fill_retries", "history": "fill_prior_rate", "amount": "fill_amount"}
_EFFECTS = ", ".join(
    f"round_even((p - {_MEMBER_CHANCE.format(**_INPUTS | {name: fill})}) * 10000, 0) / 10000 AS {name}_effect"
    for name, fill in _FILLS.items()
)

EXPLAIN_PRIORITIES_SQL = f"""
{ranked_rows_sql(FEATURE_TABLE_SQL)}
SELECT order_id, customer_id, round_even(p * 10000, 0) / 10000 AS p_recover_30d,
       round_even(ev * 100, 0) / 100 AS ev_recovered, {_EFFECTS}
FROM ranked, model_members WHERE rnk <= 500 GROUP BY rnk, order_id, customer_id, p, ev
"""

_FEATURE_GROUPS = " UNION ALL ".join(
    [
        f"SELECT month, '{f}' AS feature, CASE WHEN {f} IS NOT NULL THEN "
        f"len(list_filter((SELECT quantile_disc({f}::DOUBLE, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) FROM dated "
        f"WHERE month IS NULL), lambda e: e < {f}::DOUBLE))::VARCHAR END AS grp FROM dated"
        for f in NUMERIC_FEATURES
    ]
    + [f"SELECT month, '{f}', {f} FROM dated" for f in CATEGORICAL_FEATURES]
)

# Rows of the training period have no month here.
FEATURE_DRIFT_SQL = f"""
WITH dated AS MATERIALIZED (
    SELECT *, CASE WHEN invoice_date >= DATE '2025-01-01' THEN date_trunc('month', invoice_date)::DATE END AS month
    FROM ({FEATURE_TABLE_SQL}) WHERE invoice_date IS NOT NULL),
counts AS MATERIALIZED (SELECT month, feature, grp, count(*) AS n FROM ({_FEATURE_GROUPS}) GROUP BY ALL),
months AS (SELECT DISTINCT month FROM counts WHERE month IS NOT NULL),
both_sides AS (
    SELECT month, feature, grp, sum(old) AS old, sum(new) AS new
    FROM (SELECT months.month, feature, grp, n AS old, 0 AS new FROM counts, months WHERE counts.month IS NULL
          UNION ALL SELECT month, feature, grp, 0, n FROM counts WHERE month IS NOT NULL) GROUP BY ALL),
shares AS (SELECT *, sum(new) OVER f AS month_rows, (old + 0.5::DOUBLE) / (sum(old) OVER f + count(*) OVER f / 2) AS p,
                  (new + 0.5::DOUBLE) / (sum(new) OVER f + count(*) OVER f / 2) AS q
           FROM both_sides WINDOW f AS (PARTITION BY month, feature))
SELECT month, feature, month_rows::BIGINT AS rows, sum((q - p) * ln(q / p)) AS drift FROM shares GROUP BY ALL
"""
