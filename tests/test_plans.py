"""Plan shape: scoring stays in the JVM, and no window sends a hot key or all rows to one task."""

import re

from dunning.operators.history import feature_table, staging
from dunning.operators.model import model_from_members
from dunning.operators.scoring import score_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_python(spark, small_dir):
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    rows = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    staged = staging(rows, view_name=None)
    plan = _plan(score_rows(feature_table(staged), model, scope="all"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_history_needs_no_second_shuffle(spark, small_dir):
    """Rows are counted where they were sorted: no window, and no exchange by customer, follows the written scan."""
    staged = staging(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"), view_name=None)
    plan = _plan(feature_table(staged))
    assert "Window" not in plan and "hashpartitioning" not in plan and "SinglePartition" not in plan


def test_scan_prunes_columns(spark, small_dir):
    from dunning.operators.profiling import monthly_recovery

    staged = staging(spark.read.parquet(f"{small_dir}/raw_transactions.parquet"), view_name=None)
    plan = monthly_recovery(staged)._jdf.queryExecution().executedPlan().toString()
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(c.split(":")[0] for c in read_schema.split(",")) == {"invoice_date", "payment_date"}
