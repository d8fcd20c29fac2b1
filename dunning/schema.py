"""Table layouts and the business constants of invoice recovery.

Every job in this package works on three layouts:

* the transaction table, the typed payment log (18 columns);
* the feature table, one row per invoice with its label, ages, amount bucket
  and customer payment history (22 columns);
* the scored report, the columns handed to the outreach team (12 columns).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Recovery horizon: an invoice counts as recovered when paid within this many days.
RECOVERY_DAYS = 30
# Train/test boundary on invoice_date: train is strictly before, test on or after.
TRAIN_CUTOFF = dt.date(2025, 1, 1)
# Moment the payment log was extracted; ages of the last payment event are measured to it.
EXTRACTED_AT = dt.datetime(2025, 10, 1, 0, 0, 0)
# Number of invoices the outreach team can contact, and the range the tool allows.
CAPACITY_K = 500
CAPACITY_CHOICES = tuple(range(50, 2001, 50))
# Amount bucket edges: below 25 low, below 100 mid, below 500 high, otherwise very_high.
AMOUNT_EDGES = (25, 100, 500)
AMOUNT_BUCKETS = ("low", "mid", "high", "very_high")
# Only this exact gateway result counts as a success.
SUCCESS_STATUS = "success"
LABEL = "label_recovered_30d"

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("result_status", T.StringType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("auth_ts", T.TimestampNTZType()),
        T.StructField("capture_ts", T.TimestampNTZType()),
        T.StructField("retries", T.IntegerType()),
        T.StructField("chargeback_flag", T.BooleanType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField(LABEL, T.BooleanType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Defaults for columns missing from a load; every other missing column is NULL.
TRANSACTION_DEFAULTS = {"retries": 0, "chargeback_flag": False}

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.DecimalType(14, 2)),
        T.StructField("amount_bucket", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("result_status", T.StringType()),
        T.StructField("reason_code", T.StringType()),
        T.StructField("invoice_date", T.DateType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("chargeback_flag", T.BooleanType()),
        T.StructField("retries", T.IntegerType()),
        T.StructField("days_since_invoice", T.IntegerType()),
        T.StructField("days_since_last_event", T.IntegerType()),
        T.StructField("prev_success_cnt", T.DoubleType()),
        T.StructField("prev_total_cnt", T.DoubleType()),
        T.StructField("customer_prior_success_rate", T.DoubleType()),
        T.StructField(LABEL, T.IntegerType()),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]
HISTORY_COLUMNS = ["prev_success_cnt", "prev_total_cnt", "customer_prior_success_rate"]

# Model inputs in training order: numeric block, then categorical block.
NUMERIC_FEATURES = [
    "amount",
    "retries",
    "days_since_invoice",
    "days_since_last_event",
    "prev_success_cnt",
    "prev_total_cnt",
    "customer_prior_success_rate",
]
CATEGORICAL_FEATURES = [
    "provider",
    "payment_method",
    "currency",
    "amount_bucket",
    "country",
    "device",
    "transaction_type",
    "result_status",
]
MODEL_FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# String columns that identify a row or carry free text; never model inputs.
ID_COLUMNS = ["order_id", "customer_id", "reason_code"]

# Columns of the scored report, in export order.
REPORT_COLUMNS = [
    "order_id",
    "customer_id",
    "provider",
    "payment_method",
    "currency",
    "country",
    "device",
    "amount",
    "retries",
    "p_recover_30d",
    "ev_recovered",
    "priority_flag",
]

# Layout of the already-trained three-member scoring model.
MODEL_MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("member_id", T.LongType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("w_success", T.DoubleType()),
        T.StructField("w_retries", T.DoubleType()),
        T.StructField("w_prior_rate", T.DoubleType()),
        T.StructField("w_amount", T.DoubleType()),
        T.StructField("fill_retries", T.DoubleType()),
        T.StructField("fill_prior_rate", T.DoubleType()),
        T.StructField("fill_amount", T.DoubleType()),
        T.StructField("platt_a", T.DoubleType()),
        T.StructField("platt_b", T.DoubleType()),
    ]
)


def type_name(data_type: T.DataType) -> str:
    """Spark's SQL name of a type, e.g. 'decimal(14,2)' or 'timestamp_ntz'."""
    return data_type.simpleString()
