"""DuckDB SQL stating what some jobs return, over views named after the input
tables (raw_transactions, uploaded_invoices, model_members). Tests compare the
Spark jobs with these statements; they are written for clarity, not speed."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# The invoice feature table (see feature_table.sql).
FEATURE_TABLE_SQL = (_HERE / "feature_table.sql").read_text()

# The typed transaction table is the raw table itself.
TRANSACTIONS_SQL = "SELECT * FROM raw_transactions"

# Staged rows: 17 columns passed through, the label recomputed.
STAGING_SQL = """
SELECT order_id, customer_id, provider, payment_method, currency, amount, country, device,
       transaction_type, result_status, reason_code, auth_ts, capture_ts, retries,
       chargeback_flag, invoice_date, payment_date,
       coalesce(payment_date <= invoice_date + INTERVAL 30 DAY, false) AS label_recovered_30d
FROM raw_transactions
"""

# Extra rows of the same-day history join, per customer.
SAME_DAY_FANOUT_SQL = """
SELECT customer_id, count(*) AS shared_days, sum(m) AS rows, sum(m * m) AS joined_rows, max(m) AS max_same_day
FROM (SELECT customer_id, invoice_date, count(*) AS m FROM raw_transactions
      WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2)
GROUP BY customer_id
"""

# Invoices, recovered, unpaid and rate per invoice month.
MONTHLY_RECOVERY_SQL = f"""
SELECT date_trunc('month', invoice_date)::DATE AS month, count(*) AS invoices,
       count(*) FILTER (WHERE label_recovered_30d) AS recovered,
       count(*) FILTER (WHERE payment_date IS NULL) AS unpaid,
       count(*) FILTER (WHERE label_recovered_30d) / count(*) AS recovery_rate
FROM ({STAGING_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1
"""

# Probability of the delivered model for every row of a feature statement.
def scored_rows_sql(source: str) -> str:
    return f"""
ft AS (SELECT *, row_number() OVER () AS _rid FROM ({source})),
per_member AS (
    SELECT ft._rid, 1 / (1 + exp(m.platt_a * (m.intercept
        + m.w_success * CASE WHEN ft.result_status = 'success' THEN 1 ELSE 0 END
        + m.w_retries * coalesce(ft.retries, m.fill_retries)
        + m.w_prior_rate * coalesce(ft.customer_prior_success_rate, m.fill_prior_rate)
        + m.w_amount * coalesce(CAST(ft.amount AS DOUBLE), m.fill_amount)) + m.platt_b)) AS p
    FROM ft, model_members m
),
predicted AS (SELECT ft.*, avg(p) AS p FROM ft JOIN per_member USING (_rid) GROUP BY ALL)
"""


_SCORED_ROWS = scored_rows_sql(FEATURE_TABLE_SQL)

PREDICTED_PROBABILITY_SQL = f"""
WITH {_SCORED_ROWS}
SELECT order_id, customer_id, invoice_date, p AS p_recover_30d FROM predicted
"""

# Unpaid rows (all rows when none is unpaid), valued and ranked.
def ranked_rows_sql(source: str) -> str:
    return f"""
WITH {scored_rows_sql(source)},
chosen AS (SELECT * FROM predicted
           WHERE payment_date IS NULL OR NOT EXISTS (SELECT 1 FROM predicted WHERE payment_date IS NULL)),
valued AS (SELECT *, coalesce(CAST(amount AS DOUBLE), 0) AS amt, coalesce(CAST(amount AS DOUBLE), 0) * p AS ev FROM chosen),
ranked AS (SELECT *, row_number() OVER (ORDER BY ev DESC, order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
           provider ASC NULLS LAST, payment_method ASC NULLS LAST, currency ASC NULLS LAST, country ASC NULLS LAST,
           device ASC NULLS LAST, retries ASC NULLS LAST, p ASC NULLS LAST) AS rnk FROM valued)
"""


_RANKED = ranked_rows_sql(FEATURE_TABLE_SQL)

RANK_BY_VALUE_SQL = f"""
{_RANKED}
SELECT order_id, customer_id, amt AS amount, p AS p_recover_30d, ev AS ev_recovered, rnk AS rank FROM ranked
"""

FLAG_TOP_K_SQL = f"""
{_RANKED}
SELECT order_id, customer_id, ev AS ev_recovered, rnk AS rank, CASE WHEN rnk <= 500 THEN 1 ELSE 0 END AS priority_flag
FROM ranked
"""

CAPACITY_CUTOFF_SQL = f"""
{_RANKED}
SELECT 500 AS k_requested, least(500, count(*)) AS k_effective,
       min(ev) FILTER (WHERE rnk <= 500) AS cutoff_ev
FROM ranked
"""

# The batch scoring report: rounded scores, flags and export position.
SCORED_REPORT_SQL = f"""
{_RANKED}
SELECT order_id, customer_id, provider, payment_method, currency, country, device, amt AS amount, retries,
       round_even(p * 10000, 0) / 10000 AS p_recover_30d, round_even(ev * 100, 0) / 100 AS ev_recovered,
       CASE WHEN rnk <= 500 THEN 1 ELSE 0 END AS priority_flag, rnk AS export_position
FROM ranked
"""

OUTREACH_KPIS_SQL = f"""
{_RANKED},
report AS (SELECT label_recovered_30d AS y, amt, round_even(p * 10000, 0) / 10000 AS pr,
                  round_even(ev * 100, 0) / 100 AS evr, rnk <= 500 AS flag FROM ranked)
SELECT count(*) AS scored_rows, count(*) FILTER (WHERE flag) AS flagged_rows, avg(pr) AS mean_probability,
       coalesce(sum(amt) FILTER (WHERE flag), 0) AS flagged_amount,
       coalesce(sum(evr) FILTER (WHERE flag), 0) AS flagged_ev,
       avg(y) AS base_rate, avg(y) FILTER (WHERE flag) AS top_rate,
       CASE WHEN avg(y) <> 0 THEN (avg(y) FILTER (WHERE flag)) / avg(y) END AS lift
FROM report
"""

TOTALS_BY_CURRENCY_SQL = f"""
{_RANKED}
SELECT currency, count(*) AS flagged_rows, sum(amt) AS flagged_amount,
       sum(round_even(ev * 100, 0) / 100) AS flagged_ev
FROM ranked WHERE rnk <= 500 GROUP BY currency
"""

_TRAIN = f"(SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE invoice_date < DATE '2025-01-01')"
_TEST = f"(SELECT * FROM ({FEATURE_TABLE_SQL}) WHERE invoice_date >= DATE '2025-01-01')"

SPLIT_SUMMARY_SQL = f"""
SELECT s.split, coalesce(c.rows, 0) AS rows, c.positive_rate
FROM (VALUES ('train'), ('test')) s(split)
LEFT JOIN (SELECT CASE WHEN invoice_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split,
                  count(*) AS rows, avg(label_recovered_30d) AS positive_rate
           FROM ({FEATURE_TABLE_SQL}) WHERE invoice_date IS NOT NULL GROUP BY 1) c USING (split)
"""

AMOUNT_BUCKET_COUNTS_SQL = f"""
SELECT amount_bucket, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, amount_bucket) AS position
FROM {_TRAIN} WHERE amount_bucket IS NOT NULL GROUP BY 1
"""

TOP_PROVIDERS_SQL = f"""
SELECT provider, rows, position FROM (
  SELECT provider, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, provider) AS position
  FROM {_TRAIN} WHERE provider IS NOT NULL GROUP BY 1) WHERE position <= 10
"""

NUMERIC_MEDIANS_SQL = f"""
SELECT feature, median, median IS NOT NULL AS kept FROM (
  SELECT unnest(['amount', 'retries', 'days_since_invoice', 'days_since_last_event', 'prev_success_cnt',
                 'prev_total_cnt', 'customer_prior_success_rate']) AS feature,
         unnest([quantile_cont(CAST(amount AS DOUBLE), 0.5), quantile_cont(CAST(retries AS DOUBLE), 0.5),
                 quantile_cont(CAST(days_since_invoice AS DOUBLE), 0.5),
                 quantile_cont(CAST(days_since_last_event AS DOUBLE), 0.5), quantile_cont(prev_success_cnt, 0.5),
                 quantile_cont(prev_total_cnt, 0.5), quantile_cont(customer_prior_success_rate, 0.5)]) AS median
  FROM {_TRAIN})
"""

DESCRIBE_AMOUNT_SQL = f"""
SELECT count(a) AS count, avg(a) AS mean, stddev_samp(a) AS std, min(a) AS min,
       quantile_cont(a, 0.25) AS q25, quantile_cont(a, 0.5) AS q50, quantile_cont(a, 0.75) AS q75, max(a) AS max
FROM (SELECT CAST(amount AS DOUBLE) AS a FROM {_TRAIN})
"""

CATEGORICAL_MODES_SQL = f"""
WITH long AS (UNPIVOT {_TRAIN} ON provider, payment_method, currency, amount_bucket, country, device,
              transaction_type, result_status INTO NAME feature VALUE value),
counts AS (SELECT feature, value, count(*) AS n FROM long GROUP BY 1, 2),
best AS (SELECT feature, value AS mode FROM counts
         QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n DESC, value) = 1)
SELECT f.feature, b.mode, b.mode IS NOT NULL AS kept
FROM (VALUES ('provider'), ('payment_method'), ('currency'), ('amount_bucket'), ('country'), ('device'),
             ('transaction_type'), ('result_status')) f(feature) LEFT JOIN best b USING (feature)
"""

BALANCED_WEIGHTS_SQL = f"""
SELECT label_recovered_30d, count(*) AS rows,
       (SELECT count(*) FROM {_TRAIN}) / ((SELECT count(DISTINCT label_recovered_30d) FROM {_TRAIN}) * count(*)) AS weight
FROM {_TRAIN} GROUP BY 1
"""

_CATEGORICAL = ["provider", "payment_method", "currency", "amount_bucket", "country", "device",
                "transaction_type", "result_status"]

LABEL_RATE_BY_CATEGORY_SQL = (
    "SELECT feature, value, count(*) AS rows, avg(y) AS label_rate FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS value, CAST(label_recovered_30d AS DOUBLE) AS y FROM {_TRAIN}"
        for c in _CATEGORICAL
    )
    + ") GROUP BY 1, 2"
)

_TEST_SCORED = f"""
WITH {scored_rows_sql(f"SELECT * FROM {_TEST}")}
"""

BRIER_SCORE_SQL = f"""
{_TEST_SCORED}
SELECT count(*) AS rows, avg((p - label_recovered_30d) * (p - label_recovered_30d)) AS brier_score FROM predicted
"""

AVERAGE_PRECISION_SQL = f"""
{_TEST_SCORED},
per_score AS (SELECT p, count(*) AS n, sum(label_recovered_30d) AS pos FROM predicted GROUP BY p),
cum AS (SELECT *, sum(n) OVER (ORDER BY p DESC) AS cn, sum(pos) OVER (ORDER BY p DESC) AS cp FROM per_score)
SELECT sum(n) AS rows, sum(pos) AS positives,
       CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) END AS average_precision
FROM cum
"""

CALIBRATION_BINS_SQL = f"""
{_TEST_SCORED}
SELECT band, count(*) AS rows, avg(p) AS mean_p, avg(label_recovered_30d) AS label_rate FROM (
  SELECT p, label_recovered_30d, (p >= 0.1)::INT + (p >= 0.2)::INT + (p >= 0.3)::INT + (p >= 0.4)::INT
         + (p >= 0.5)::INT + (p >= 0.6)::INT + (p >= 0.7)::INT + (p >= 0.8)::INT + (p >= 0.9)::INT AS band
  FROM predicted) GROUP BY band
"""

_FEATURE_COLUMNS = [
    "order_id", "customer_id", "provider", "payment_method", "currency", "amount", "amount_bucket", "country",
    "device", "transaction_type", "result_status", "reason_code", "invoice_date", "payment_date",
    "chargeback_flag", "retries", "days_since_invoice", "days_since_last_event", "prev_success_cnt",
    "prev_total_cnt", "customer_prior_success_rate", "label_recovered_30d",
]
_HISTORY = ["prev_success_cnt", "prev_total_cnt", "customer_prior_success_rate"]

# The source view's join: every invoice paired with each same-day history of its customer.
JOINED_FEATURE_TABLE_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT {", ".join(("h." + c) if c in _HISTORY else ("i." + c) for c in _FEATURE_COLUMNS)}
FROM ft i LEFT JOIN (SELECT customer_id, invoice_date, {", ".join(_HISTORY)} FROM ft
                     WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL) h
  ON i.customer_id = h.customer_id AND i.invoice_date = h.invoice_date
"""

ROWS_TO_SCORE_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL})
SELECT * FROM ft WHERE payment_date IS NULL OR NOT EXISTS (SELECT 1 FROM ft WHERE payment_date IS NULL)
"""

TEMPORAL_SPLIT_SQL = f"""
SELECT *, CASE WHEN invoice_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split
FROM ({FEATURE_TABLE_SQL}) WHERE invoice_date IS NOT NULL
"""

MEMBER_PREDICTIONS_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
z AS (SELECT ft.order_id, ft.customer_id, ft.invoice_date, m.member_id, m.platt_a, m.platt_b, m.intercept
        + m.w_success * CASE WHEN ft.result_status = 'success' THEN 1 ELSE 0 END
        + m.w_retries * coalesce(ft.retries, m.fill_retries)
        + m.w_prior_rate * coalesce(ft.customer_prior_success_rate, m.fill_prior_rate)
        + m.w_amount * coalesce(CAST(ft.amount AS DOUBLE), m.fill_amount) AS margin
      FROM ft, model_members m)
SELECT order_id, customer_id, invoice_date, member_id, margin, 1 / (1 + exp(-margin)) AS p_uncalibrated,
       1 / (1 + exp(platt_a * margin + platt_b)) AS p_calibrated
FROM z
"""

CAPACITY_CURVE_SQL = f"""
{_RANKED},
n AS (SELECT count(*) AS n FROM ranked),
ks AS (SELECT CAST(k AS INTEGER) AS k FROM range(50, 2001, 50) t(k))
SELECT ks.k, least(ks.k, n.n) AS flagged_rows,
       coalesce((SELECT sum(amt) FROM ranked WHERE rnk <= ks.k), 0) AS flagged_amount,
       coalesce((SELECT sum(ev) FROM ranked WHERE rnk <= ks.k), 0) AS flagged_ev,
       (SELECT avg(p) FROM ranked WHERE rnk <= ks.k) AS mean_probability
FROM ks, n
"""

OUTREACH_WORKLIST_SQL = f"""
{_RANKED},
report AS (SELECT order_id, customer_id, provider, payment_method, currency, country, device, amt AS amount,
                  retries, round_even(p * 10000, 0) / 10000 AS p_recover_30d,
                  round_even(ev * 100, 0) / 100 AS ev_recovered, 1 AS priority_flag, rnk
           FROM ranked WHERE rnk <= 500)
SELECT * EXCLUDE (rnk), row_number() OVER (ORDER BY ev_recovered DESC, rnk) AS position FROM report
"""

PREVIEW_ROWS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY {", ".join(c + " ASC NULLS LAST" for c in _FEATURE_COLUMNS)}) AS INTEGER)
       AS position
FROM ({FEATURE_TABLE_SQL})
ORDER BY position LIMIT 10
"""

NULL_FRACTIONS_SQL = f"""
WITH ft AS ({FEATURE_TABLE_SQL}),
long AS ({" UNION ALL ".join(f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_fraction FROM ft" for c in _FEATURE_COLUMNS)})
SELECT column_name, null_fraction, CAST(row_number() OVER (ORDER BY null_fraction DESC, column_name) AS INTEGER) AS position
FROM long ORDER BY position LIMIT 10
"""

_FEATURE_TYPES = [
    "string", "string", "string", "string", "string", "decimal(14,2)", "string", "string", "string", "string",
    "string", "string", "date", "date", "boolean", "int", "int", "int", "double", "double", "double", "int",
]

TABLE_PROFILE_SQL = f"""
SELECT t.column_name, t.data_type, t.ordinal, (SELECT count(*) FROM ({FEATURE_TABLE_SQL})) AS n_rows, 22 AS n_columns
FROM (VALUES {", ".join(f"('{c}', '{t}', {i + 1})" for i, (c, t) in enumerate(zip(_FEATURE_COLUMNS, _FEATURE_TYPES)))})
     t(column_name, data_type, ordinal)
"""

_NUMERIC = ["amount", "retries", "days_since_invoice", "days_since_last_event", "prev_success_cnt", "prev_total_cnt",
            "customer_prior_success_rate", "label_recovered_30d"]

LABEL_CORRELATIONS_SQL = f"""
WITH r AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, corr(CAST(label_recovered_30d AS DOUBLE), CAST({c} AS DOUBLE)) AS c FROM {_TRAIN}"
    for c in _NUMERIC)}),
clean AS (SELECT feature, CASE WHEN isnan(c) THEN NULL ELSE c END AS correlation FROM r)
SELECT feature, correlation, CAST(row_number() OVER (ORDER BY correlation ASC NULLS LAST, feature) AS INTEGER) AS position
FROM clean
"""

MODEL_MEMBERS_SQL = "SELECT * FROM model_members"

# Upload cells typed as the reader does: text kept, numbers and dates parsed after trimming.
_DEC = "TRY_CAST(trim({c}) AS DECIMAL(38,18))"
_WHOLE = "CASE WHEN " + _DEC + " = floor(" + _DEC + ") THEN TRY_CAST(" + _DEC + " AS INTEGER) END"


def _upload_cell(c: str, t: str) -> str:
    cell = f"NULLIF({c}, '')"
    if c == "label_recovered_30d":
        whole = _WHOLE.format(c=cell)
        return f"CASE WHEN {whole} IN (0, 1) THEN {whole} END AS {c}"
    if t == "string":
        return f"{cell} AS {c}"
    if t == "decimal(14,2)":
        return f"TRY_CAST(round({_DEC.format(c=cell)}, 2) AS DECIMAL(14,2)) AS {c}"
    if t == "int":
        return f"{_WHOLE.format(c=cell)} AS {c}"
    if t == "double":
        return f"CAST({_DEC.format(c=cell)} AS DOUBLE) AS {c}"
    if t == "date":
        return (f"CASE WHEN regexp_full_match(trim({cell}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                f"THEN TRY_CAST(trim({cell}) AS DATE) END AS {c}")
    return (f"CASE WHEN lower(trim({cell})) IN ('true', 't') THEN true "
            f"WHEN lower(trim({cell})) IN ('false', 'f') THEN false END AS {c}")


UPLOADED_FEATURES_SQL = (
    "SELECT " + ", ".join(_upload_cell(c, t) for c, t in zip(_FEATURE_COLUMNS, _FEATURE_TYPES)) + " FROM uploaded_invoices"
)

_UPLOAD_RANKED = ranked_rows_sql(UPLOADED_FEATURES_SQL)

SCORED_UPLOAD_SQL = f"""
{_UPLOAD_RANKED}
SELECT order_id, customer_id, provider, payment_method, currency, country, device, amt AS amount, retries,
       round_even(p * 10000, 0) / 10000 AS p_recover_30d, round_even(ev * 100, 0) / 100 AS ev_recovered,
       CASE WHEN rnk <= 500 THEN 1 ELSE 0 END AS priority_flag, label_recovered_30d, rnk AS rank
FROM ranked
"""

UPLOAD_KPIS_SQL = OUTREACH_KPIS_SQL.replace(_RANKED, _UPLOAD_RANKED)

UPLOAD_WORKLIST_SQL = OUTREACH_WORKLIST_SQL.replace(_RANKED, _UPLOAD_RANKED)

BACKTEST_SQL = f"""
{_TEST_SCORED},
valued AS (SELECT *, coalesce(CAST(amount AS DOUBLE), 0) * p AS ev FROM predicted),
ranked AS (SELECT *, row_number() OVER (ORDER BY ev DESC, order_id ASC NULLS LAST) AS rnk FROM valued),
per_score AS (SELECT p, count(*) AS n, sum(label_recovered_30d) AS pos FROM predicted GROUP BY p),
cum AS (SELECT *, sum(n) OVER (ORDER BY p DESC) AS cn, sum(pos) OVER (ORDER BY p DESC) AS cp FROM per_score),
ap AS (SELECT CASE WHEN sum(pos) > 0 THEN sum(pos * cp / cn) / sum(pos) END AS average_precision FROM cum)
SELECT count(*) AS scored_rows, count(*) FILTER (WHERE rnk <= 500) AS flagged_rows,
       avg(label_recovered_30d) AS base_rate, avg(label_recovered_30d) FILTER (WHERE rnk <= 500) AS top_rate,
       CASE WHEN avg(label_recovered_30d) <> 0
            THEN (avg(label_recovered_30d) FILTER (WHERE rnk <= 500)) / avg(label_recovered_30d) END AS lift,
       (SELECT average_precision FROM ap) AS average_precision,
       avg((p - label_recovered_30d) * (p - label_recovered_30d)) AS brier_score
FROM ranked
"""

STANDARDIZE_STATS_SQL = f"""
WITH t AS {_TRAIN},
med AS (SELECT quantile_cont(CAST(amount AS DOUBLE), 0.5) AS amount, quantile_cont(CAST(retries AS DOUBLE), 0.5) AS retries,
               quantile_cont(CAST(days_since_invoice AS DOUBLE), 0.5) AS days_since_invoice,
               quantile_cont(CAST(days_since_last_event AS DOUBLE), 0.5) AS days_since_last_event,
               quantile_cont(prev_success_cnt, 0.5) AS prev_success_cnt, quantile_cont(prev_total_cnt, 0.5) AS prev_total_cnt,
               quantile_cont(customer_prior_success_rate, 0.5) AS customer_prior_success_rate FROM t),
filled AS (SELECT {", ".join(f"coalesce(CAST(t.{c} AS DOUBLE), med.{c}) AS {c}" for c in _NUMERIC[:-1])} FROM t, med),
stats AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_pop({c}) AS sd, (SELECT {c} FROM med) AS median FROM filled"
    for c in _NUMERIC[:-1])})
SELECT feature, mean, CASE WHEN sd = 0 OR sd IS NULL THEN 1.0 ELSE sd END AS scale FROM stats WHERE median IS NOT NULL
"""

CATEGORY_VOCABULARY_SQL = f"""
WITH t AS {_TRAIN},
num AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_NUMERIC[:-1]))}) v(feature, k)
        WHERE (SELECT count(*) FROM t WHERE CASE feature {" ".join(f"WHEN '{c}' THEN {c} IS NOT NULL" for c in _NUMERIC[:-1])} END) > 0),
cat AS (SELECT DISTINCT feature, value, k FROM ({" UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS value, {i} AS k FROM t WHERE {c} IS NOT NULL" for i, c in enumerate(_CATEGORICAL))})),
ordered AS (SELECT feature, NULL AS value, 0 AS grp, k, NULL::BLOB AS vkey FROM num
            UNION ALL SELECT feature, value, 1, k, encode(value) FROM cat)
SELECT feature, value, CAST(row_number() OVER (ORDER BY grp, k, vkey) AS INTEGER) AS position FROM ordered
"""

_TRAINING_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _FEATURE_COLUMNS)

# Three unshuffled folds per class: class sizes split n div 3 (+1 by the
# offset rule), filled in consecutive runs in training order.
STRATIFIED_FOLDS_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER (ORDER BY {_TRAINING_ORDER}) AS rn FROM {_TRAIN}),
classes AS (SELECT label_recovered_30d, count(*) AS n, min(rn) AS first FROM numbered GROUP BY 1),
offsets AS (SELECT label_recovered_30d, n,
                   coalesce(sum(n) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
            FROM classes),
sized AS (SELECT label_recovered_30d, n // 3 + CASE WHEN (((0 - o) % 3) + 3) % 3 < n % 3 THEN 1 ELSE 0 END AS s0,
                 n // 3 + CASE WHEN (((1 - o) % 3) + 3) % 3 < n % 3 THEN 1 ELSE 0 END AS s1 FROM offsets),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label_recovered_30d ORDER BY rn) - 1 AS r FROM numbered)
SELECT rn AS row_number, order_id, label_recovered_30d,
       CASE WHEN r < s0 THEN 0 WHEN r < s0 + s1 THEN 1 ELSE 2 END AS fold
FROM ranked JOIN sized USING (label_recovered_30d)
"""

# Long-form design of train and test rows with training-only statistics.
_NUMERIC_FEATURES = _NUMERIC[:-1]
DESIGN_MATRIX_SQL = f"""
WITH t AS {_TRAIN}, s AS {_TEST},
med AS (SELECT {", ".join(f"quantile_cont(CAST({c} AS DOUBLE), 0.5) AS {c}" for c in _NUMERIC_FEATURES)} FROM t),
std AS (SELECT {", ".join(f"avg(coalesce(CAST(t.{c} AS DOUBLE), med.{c})) AS m_{c}, stddev_pop(coalesce(CAST(t.{c} AS DOUBLE), med.{c})) AS s_{c}" for c in _NUMERIC_FEATURES)} FROM t, med),
modes AS ({CATEGORICAL_MODES_SQL}),
vocab AS ({CATEGORY_VOCABULARY_SQL}),
numbered AS (SELECT *, 'train' AS split, row_number() OVER (ORDER BY {_TRAINING_ORDER}) AS rn FROM t
             UNION ALL
             SELECT *, 'test' AS split, row_number() OVER (ORDER BY {_TRAINING_ORDER}) AS rn FROM s),
numeric_entries AS ({" UNION ALL ".join(
    f"SELECT split, rn, (SELECT position FROM vocab WHERE feature = '{c}' AND value IS NULL) AS position, "
    f"(coalesce(CAST(numbered.{c} AS DOUBLE), med.{c}) - std.m_{c}) / "
    f"CASE WHEN std.s_{c} = 0 OR std.s_{c} IS NULL THEN 1.0 ELSE std.s_{c} END AS value "
    f"FROM numbered, med, std WHERE med.{c} IS NOT NULL"
    for c in _NUMERIC_FEATURES)}),
categorical_entries AS ({" UNION ALL ".join(
    f"SELECT n.split, n.rn, v.position, 1.0 AS value FROM numbered n "
    f"JOIN vocab v ON v.feature = '{c}' AND v.value = coalesce(n.{c}, (SELECT mode FROM modes WHERE feature = '{c}'))"
    for c in _CATEGORICAL)})
SELECT split, rn AS row_number, position, value FROM numeric_entries
UNION ALL
SELECT split, rn AS row_number, position, value FROM categorical_entries
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT customer_id, count(*) AS invoices, count(*) FILTER (WHERE label_recovered_30d) AS recovered,
       count(*) FILTER (WHERE label_recovered_30d) / count(*) AS recovery_rate,
       count(*) FILTER (WHERE result_status = 'success') AS successes,
       count(*) FILTER (WHERE payment_date IS NULL) AS unpaid,
       CAST(coalesce(sum(amount) FILTER (WHERE payment_date IS NULL), 0) AS DOUBLE) AS unpaid_amount,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice
FROM ({STAGING_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# Query name -> statement.
ORACLE_SQL = {
    "predict_recovery": PREDICTED_PROBABILITY_SQL,
    "rank_by_value": RANK_BY_VALUE_SQL,
    "flag_top_k": FLAG_TOP_K_SQL,
    "capacity_cutoff": CAPACITY_CUTOFF_SQL,
    "score_unpaid_invoices": SCORED_REPORT_SQL,
    "recovery_kpis": OUTREACH_KPIS_SQL,
    "top_k_totals_by_currency": TOTALS_BY_CURRENCY_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "amount_bucket_counts": AMOUNT_BUCKET_COUNTS_SQL,
    "top_providers": TOP_PROVIDERS_SQL,
    "numeric_medians": NUMERIC_MEDIANS_SQL,
    "describe_amount": DESCRIBE_AMOUNT_SQL,
    "categorical_modes": CATEGORICAL_MODES_SQL,
    "balanced_weights": BALANCED_WEIGHTS_SQL,
    "label_rate_by_category": LABEL_RATE_BY_CATEGORY_SQL,
    "brier_score": BRIER_SCORE_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "calibration_bins": CALIBRATION_BINS_SQL,
    "member_predictions": MEMBER_PREDICTIONS_SQL,
    "capacity_curve": CAPACITY_CURVE_SQL,
    "outreach_worklist": OUTREACH_WORKLIST_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "null_fractions": NULL_FRACTIONS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "label_correlations": LABEL_CORRELATIONS_SQL,
    "save_model_tables": MODEL_MEMBERS_SQL,
    "read_uploaded_features": UPLOADED_FEATURES_SQL,
    "score_uploaded_invoices": SCORED_UPLOAD_SQL,
    "uploaded_kpis": UPLOAD_KPIS_SQL,
    "uploaded_worklist": UPLOAD_WORKLIST_SQL,
    "backtest_top_k": BACKTEST_SQL,
    "standardize_stats": STANDARDIZE_STATS_SQL,
    "category_vocabulary": CATEGORY_VOCABULARY_SQL,
    "stratified_folds": STRATIFIED_FOLDS_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
    # Jobs that maintain a table incrementally end equal to the batch statement.
    "stream_conform_transactions": TRANSACTIONS_SQL,
    "stream_feature_table": FEATURE_TABLE_SQL,
    "stream_recovery_by_month": MONTHLY_RECOVERY_SQL,
    "stream_unpaid_scores": SCORED_REPORT_SQL,
}
