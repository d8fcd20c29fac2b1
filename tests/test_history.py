import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F
from dunning.operators.history import feature_table, feature_table_joined, same_day_fanout, staging
from dunning.plans.oracles import ORACLE_SQL
from dunning.schema import TRANSACTION_SCHEMA

D = dt.date


def _tx(spark, rows):
    """Transactions with only the given columns; every other column NULL."""
    full = []
    names = TRANSACTION_SCHEMA.fieldNames()
    for r in rows:
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def _customer_rows():
    return [
        {"order_id": "o1", "customer_id": "c", "invoice_date": D(2025, 1, 1), "result_status": "success"},
        {"order_id": "o2", "customer_id": "c", "invoice_date": D(2025, 1, 5), "result_status": "failed"},
        {"order_id": "o3", "customer_id": "c", "invoice_date": D(2025, 1, 5), "result_status": "success"},
        {"order_id": "o4", "customer_id": "c", "invoice_date": D(2025, 1, 9), "result_status": "failed"},
    ]


def test_history_counts_earlier_rows(spark):
    ft = feature_table(staging(_tx(spark, _customer_rows()), view_name=None))
    got = {r.order_id: (r.prev_success_cnt, r.prev_total_cnt, r.customer_prior_success_rate) for r in ft.collect()}
    assert got["o1"] == (0.0, 0.0, None)
    assert got["o2"] == (1.0, 1.0, 1.0)
    assert got["o3"] == (1.0, 2.0, 0.5)
    assert got["o4"][:2] == (2.0, 3.0) and got["o4"][2] == pytest.approx(2 / 3)


def test_null_keys_get_null_history(spark):
    rows = _customer_rows() + [
        {"order_id": "n1", "customer_id": None, "invoice_date": D(2025, 1, 2)},
        {"order_id": "n2", "customer_id": "c", "invoice_date": None, "result_status": "success"},
    ]
    ft = feature_table(staging(_tx(spark, rows), view_name=None))
    got = {r.order_id: (r.prev_success_cnt, r.prev_total_cnt) for r in ft.collect()}
    assert got["n1"] == (None, None) and got["n2"] == (None, None)
    assert got["o4"] == (2.0, 3.0)


def test_joined_history_fans_out_same_day(spark):
    rows = _customer_rows() + [{"order_id": "n1", "customer_id": None, "invoice_date": D(2025, 1, 2)}]
    joined = feature_table_joined(staging(_tx(spark, rows), view_name=None)).collect()
    assert len(joined) == 7
    jan5 = sorted((r.order_id, r.prev_total_cnt) for r in joined if r.invoice_date == D(2025, 1, 5))
    assert jan5 == [("o2", 1.0), ("o2", 2.0), ("o3", 1.0), ("o3", 2.0)]
    fan = same_day_fanout(_tx(spark, rows)).collect()
    assert [(r.customer_id, r.shared_days, r.rows, r.joined_rows, r.max_same_day) for r in fan] == [("c", 1, 2, 4, 2)]


def test_copies_of_one_row_get_distinct_counts(spark):
    # One hot customer holding many exact copies must still be counted 0..n-1.
    rows = [{"order_id": "x", "customer_id": "hot", "invoice_date": D(2025, 1, 1), "result_status": "success"}] * 300
    ft = feature_table(staging(_tx(spark, rows).repartition(7), view_name=None))
    counts = sorted(r.prev_total_cnt for r in ft.collect())
    assert counts == [float(i) for i in range(300)]


def test_joined_row_count_law(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    staged = staging(raw, view_name=None)
    extra = same_day_fanout(raw).agg(F.sum(F.col("joined_rows") - F.col("rows"))).first()[0] or 0
    assert feature_table_joined(staged).count() - feature_table(staged).count() == extra
