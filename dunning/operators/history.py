"""Staging and the invoice feature table.

The feature table has one row per invoice: the raw descriptive columns, the
30-day label, two ages, the amount bucket and the customer's payment history
up to that invoice (earlier attempts, earlier successes and their ratio).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.functions.features import (
    amount_bucket,
    days_since_invoice,
    days_since_last_event,
    prior_success_rate,
    recovered_within,
    recovery_label,
)
from dunning.operators.scan import running_totals
from dunning.schema import (
    EXTRACTED_AT,
    FEATURE_COLUMNS,
    FEATURE_SCHEMA,
    HISTORY_COLUMNS,
    LABEL,
    SUCCESS_STATUS,
    TRANSACTION_COLUMNS,
)

STAGING_VIEW = "staging_transactions"
FEATURE_VIEW = "feature_view"


def staging(raw: DataFrame, view_name: str | None = STAGING_VIEW) -> DataFrame:
    """Pass the first 17 transaction columns through and recompute the label.

    The stored label is discarded: an invoice is recovered when paid within 30
    days of its invoice date (day 30 included, early payment included), and
    never NULL. The result is also registered as a replaceable temporary view.
    """
    staged = raw.select(*[F.col(c) for c in TRANSACTION_COLUMNS[:-1]], recovered_within("invoice_date", "payment_date").alias(LABEL))
    if view_name:
        staged.createOrReplaceTempView(view_name)
    return staged


def history_order() -> list[Column]:
    """Order of a customer's rows: invoice date, order id, then every other
    staged column in table order, NULLs last. Only exact copies tie."""
    rest = [c for c in TRANSACTION_COLUMNS if c not in ("customer_id", "invoice_date", "order_id")]
    return [F.col("invoice_date").asc_nulls_last(), F.col("order_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in rest
    ]


def with_customer_history(staged: DataFrame, carried: DataFrame | None = None) -> DataFrame:
    """Add prev_total_cnt, prev_success_cnt (doubles) and customer_prior_success_rate.

    A row's history counts the same customer's rows that precede it in
    ``history_order``; customer_id is compared exactly. Rows without a
    customer_id or invoice_date get NULL history; they never precede a dated
    row, so they change no other row's history.

    ``carried`` optionally holds counts from rows stored elsewhere that precede
    every row of ``staged`` for the same customer (columns customer_id,
    prev_total_cnt, prev_success_cnt); they are added to each row's counts.
    This is how an incremental merge extends a stored table.
    """
    keyed = F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
    measures = {
        "prev_total_cnt": F.lit(1),
        "prev_success_cnt": F.coalesce((F.col("result_status") == SUCCESS_STATUS).cast("int"), F.lit(0)),
    }
    # Every row goes through one sorted scan. Rows without a customer form a
    # segment of their own (split across partitions like any other) and rows
    # without a date sort last in theirs, so neither changes a dated row's
    # counts; their own history is set to NULL afterwards.
    segment = [F.col("customer_id").isNull(), F.coalesce(F.col("customer_id"), F.lit(""))]
    if carried is not None:
        # One synthetic row per customer, ordered before all of its real rows,
        # carries the earlier counts into the running sums.
        marker = "_carry_row"
        seed = carried.select(
            *[F.lit(None).cast(staged.schema[c].dataType).alias(c) for c in staged.columns if c != "customer_id"],
            F.col("customer_id"),
            F.col("prev_total_cnt").alias("_w_total"),
            F.col("prev_success_cnt").alias("_w_success"),
            F.lit(True).alias(marker),
        ).select(*staged.columns, "_w_total", "_w_success", marker)
        real = staged.select("*", F.lit(1).alias("_w_total"), measures["prev_success_cnt"].alias("_w_success"), F.lit(False).alias(marker))
        both = real.unionByName(seed)
        order = [F.col(marker).desc()] + history_order()
        counted = running_totals(
            both,
            order,
            {"prev_total_cnt": F.col("_w_total"), "prev_success_cnt": F.col("_w_success")},
            segment=segment,
        ).where(~F.col(marker))
    else:
        counted = running_totals(staged, history_order(), measures, segment=segment)
    counted = counted.select(
        *staged.columns,
        *[F.when(keyed, F.col(c).cast("double")).alias(c) for c in ("prev_total_cnt", "prev_success_cnt")],
    )
    return counted.withColumn(
        "customer_prior_success_rate", prior_success_rate("prev_success_cnt", "prev_total_cnt")
    )


def _feature_columns(frame: DataFrame, as_of: dt.datetime) -> list[Column]:
    derived = {
        "amount_bucket": amount_bucket("amount"),
        "days_since_invoice": days_since_invoice("auth_ts", "invoice_date"),
        "days_since_last_event": days_since_last_event("capture_ts", "auth_ts", as_of),
        LABEL: recovery_label("invoice_date", "payment_date"),
    }
    cols = []
    for field in FEATURE_SCHEMA.fields:
        c = derived.get(field.name, F.col(field.name) if field.name in frame.columns else None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return cols


def feature_table(
    staged: DataFrame, as_of: dt.datetime = EXTRACTED_AT, view_name: str | None = None
) -> DataFrame:
    """The 22-column invoice feature table, one row per staged row.

    Timestamps and the stored label are dropped; ages are measured to
    ``as_of`` (pinned, never the wall clock, so reruns agree). With
    ``view_name`` the table is also registered as a replaceable temporary
    view for SQL users.
    """
    with_history = with_customer_history(staged)
    table = with_history.select(*_feature_columns(with_history, as_of))
    if view_name:
        table.createOrReplaceTempView(view_name)
    return table


def feature_table_joined(staged: DataFrame, as_of: dt.datetime = EXTRACTED_AT) -> DataFrame:
    """The feature table as the source view defines it.

    Each invoice is left-joined on (customer_id, invoice_date) to the history
    of every row of that customer-day, so m same-day invoices become m*m rows.
    NULL keys match nothing and keep NULL history. It equals
    :func:`feature_table` wherever customers have one invoice per day.
    """
    per_row = feature_table(staged, as_of)
    history = per_row.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()).select(
        F.col("customer_id").alias("_h_customer"),
        F.col("invoice_date").alias("_h_date"),
        *HISTORY_COLUMNS,
    )
    invoices = per_row.drop(*HISTORY_COLUMNS)
    joined = invoices.join(
        history,
        (invoices["customer_id"] == history["_h_customer"]) & (invoices["invoice_date"] == history["_h_date"]),
        "left",
    )
    return joined.select(*FEATURE_COLUMNS)


def same_day_fanout(transactions: DataFrame) -> DataFrame:
    """Per customer, how many extra rows the same-day history join creates.

    Customer-days with m >= 2 rows are counted: shared_days, rows (sum of m),
    joined_rows (sum of m*m) and max_same_day. Both steps are aggregations
    with map-side partial aggregation, so a hot customer costs no more than
    its number of distinct days.
    """
    days = (
        transactions.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
        .groupBy("customer_id", "invoice_date")
        .agg(F.count(F.lit(1)).alias("m"))
        .where(F.col("m") >= 2)
    )
    return days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("shared_days"),
        F.sum("m").cast("bigint").alias("rows"),
        F.sum(F.col("m") * F.col("m")).cast("bigint").alias("joined_rows"),
        F.max("m").cast("bigint").alias("max_same_day"),
    )
