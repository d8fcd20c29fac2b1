import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from dunning.schema import TRANSACTION_SCHEMA
from dunning.sources.transactions import conform_transactions


def test_absent_columns_get_defaults_and_nulls_stay(spark):
    df = spark.createDataFrame([("o1", None, None), ("o2", 3, True)], "order_id string, retries int, chargeback_flag boolean")
    typed = conform_transactions(df.drop("chargeback_flag")).collect()
    assert [(r.retries, r.chargeback_flag) for r in typed] == [(None, False), (3, False)]
    assert conform_transactions(df).schema == TRANSACTION_SCHEMA
    typed = conform_transactions(df.select("order_id")).collect()
    assert all(r.retries == 0 and r.chargeback_flag is False and r.invoice_date is None for r in typed)


def test_value_that_does_not_fit_fails_the_load(spark):
    df = spark.createDataFrame([("o1", "12.50"), ("o2", "not a number")], "order_id string, amount string")
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        conform_transactions(df).collect()
    ok = spark.createDataFrame([("o1", "12.50", "2025-01-02")], "order_id string, amount string, invoice_date string")
    row = conform_transactions(ok).first()
    assert float(row.amount) == 12.5 and row.invoice_date == dt.date(2025, 1, 2)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("column", "kind", "value"),
    [("amount", "string", "12.3456"), ("amount", "double", 12.3456), ("retries", "double", 2.7), ("retries", "string", "2.7"),
     ("invoice_date", "timestamp_ntz", dt.datetime(2025, 1, 2, 10)), ("invoice_date", "string", "2025-01-02 10:00:00"),
     ("chargeback_flag", "int", 5)],
)
def test_value_that_its_type_would_alter_fails_the_load(spark, ansi, column, kind, value):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            conform_transactions(spark.createDataFrame([(value,)], f"{column} {kind}")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_raw_table_passes_through_unchanged(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    typed = conform_transactions(raw)
    assert typed.schema == TRANSACTION_SCHEMA
    assert typed.exceptAll(raw).count() == 0 and raw.exceptAll(typed).count() == 0
