import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from dunning.operators import scoring as S
from dunning.operators.history import feature_table, staging


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-100, 100, allow_nan=False), min_size=0, max_size=40), st.integers(1, 30), st.integers(1, 5))
def test_flags_take_exactly_the_best_k(spark, values, k, parts):
    rows = [(f"o{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "order_id string, ev_recovered double").repartition(parts)
    out = S.flag_top_k(S.rank_by_value(df), k).collect()
    flagged = [r.ev_recovered for r in out if r.priority_flag == 1]
    others = [r.ev_recovered for r in out if r.priority_flag == 0]
    assert len(flagged) == min(k, len(values)) and len(out) == len(values)
    assert not others or not flagged or max(others) <= min(flagged)
    assert sorted(r["rank"] for r in out) == list(range(1, len(values) + 1))


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    one = spark_rows(feature_table(staging(raw.coalesce(1), view_name=None)))
    many = spark_rows(feature_table(staging(raw.repartition(13), view_name=None)))
    assert multiset_diff(one, many) == ([], [])


def test_later_invoices_never_change_earlier_history(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    day = dt.date(2024, 6, 1)
    early = F.col("invoice_date") < F.lit(day)
    full = feature_table(staging(raw, view_name=None)).where(early)
    alone = feature_table(staging(raw.where(early), view_name=None))
    assert multiset_diff(spark_rows(full), spark_rows(alone)) == ([], [])


def test_feature_view_is_queryable(spark, small_dir):
    from dunning.plans import inputs

    n = inputs.features(spark, small_dir).count()
    assert spark.sql("SELECT count(*) AS n FROM feature_view").first().n == n
