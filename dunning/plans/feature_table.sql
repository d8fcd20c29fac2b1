-- The invoice feature table, as plain SQL over the table raw_transactions.
-- A customer's rows are ordered by invoice date, order id, then every other
-- staged column in table order (NULLs last); history counts earlier rows.
WITH staged AS (
    SELECT order_id, customer_id, provider, payment_method, currency, amount, country, device,
           transaction_type, result_status, reason_code, auth_ts, capture_ts, retries,
           chargeback_flag, invoice_date, payment_date,
           coalesce(payment_date <= invoice_date + INTERVAL 30 DAY, false) AS label_recovered_30d
    FROM raw_transactions
),
keyed AS (
    SELECT *,
           count(*) OVER w AS prev_total,
           coalesce(sum(CASE WHEN result_status = 'success' THEN 1 ELSE 0 END) OVER w, 0) AS prev_success
    FROM staged
    WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
    WINDOW w AS (
        PARTITION BY customer_id
        ORDER BY invoice_date ASC NULLS LAST, order_id ASC NULLS LAST, provider ASC NULLS LAST,
                 payment_method ASC NULLS LAST, currency ASC NULLS LAST, amount ASC NULLS LAST,
                 country ASC NULLS LAST, device ASC NULLS LAST, transaction_type ASC NULLS LAST,
                 result_status ASC NULLS LAST, reason_code ASC NULLS LAST, auth_ts ASC NULLS LAST,
                 capture_ts ASC NULLS LAST, retries ASC NULLS LAST, chargeback_flag ASC NULLS LAST,
                 payment_date ASC NULLS LAST, label_recovered_30d ASC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
with_history AS (
    SELECT * FROM keyed
    UNION ALL
    SELECT *, NULL AS prev_total, NULL AS prev_success
    FROM staged
    WHERE customer_id IS NULL OR invoice_date IS NULL
)
SELECT
    order_id, customer_id, provider, payment_method, currency, amount,
    CASE WHEN amount < 25 THEN 'low' WHEN amount < 100 THEN 'mid'
         WHEN amount < 500 THEN 'high' ELSE 'very_high' END AS amount_bucket,
    country, device, transaction_type, result_status, reason_code, invoice_date, payment_date,
    chargeback_flag, retries,
    CAST(coalesce(greatest(0, date_sub('day', CAST(invoice_date AS TIMESTAMP),
                                        coalesce(auth_ts, CAST(invoice_date AS TIMESTAMP)))), 0) AS INTEGER)
        AS days_since_invoice,
    CAST(coalesce(date_sub('day', coalesce(capture_ts, auth_ts), TIMESTAMP '2025-10-01 00:00:00'), 999) AS INTEGER)
        AS days_since_last_event,
    CAST(prev_success AS DOUBLE) AS prev_success_cnt,
    CAST(prev_total AS DOUBLE) AS prev_total_cnt,
    CASE WHEN prev_total > 0 THEN CAST(prev_success AS DOUBLE) / prev_total END AS customer_prior_success_rate,
    CAST(label_recovered_30d AS INTEGER) AS label_recovered_30d
FROM with_history
