import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from dunning.operators import store
from dunning.operators.history import feature_table, staging
from dunning.operators.store import merge_load, stored_features


def _staged(spark, folder):
    return staging(spark.read.parquet(f"{folder}/raw_transactions.parquet"), view_name=None)


def test_merge_equals_rebuild_and_reruns_are_idempotent(spark, data_root, scratch):
    staged = _staged(spark, f"{data_root}/odd")
    early = F.col("invoice_date") < F.lit(dt.date(2025, 7, 1))
    merge_load(spark, scratch, staged.where(early), "first")
    merge_load(spark, scratch, staged.where(~early | F.col("invoice_date").isNull()), "second")
    expected = spark_rows(feature_table(staged))
    merged = spark_rows(stored_features(spark, scratch))
    assert multiset_diff(merged, expected) == ([], [])
    # The same batch again (a rerun after a stop) leaves the same table.
    merge_load(spark, scratch, staged.where(~early | F.col("invoice_date").isNull()), "second")
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), expected) == ([], [])


def test_late_rows_rewrite_later_history(spark, data_root, scratch):
    staged = _staged(spark, f"{data_root}/sf0.001")
    # A load of recent rows first, then older rows arriving late.
    recent = F.col("invoice_date") >= F.lit(dt.date(2024, 1, 1))
    merge_load(spark, scratch, staged.where(recent), "recent")
    merge_load(spark, scratch, staged.where(~recent | F.col("invoice_date").isNull()), "late")
    expected = spark_rows(feature_table(staged))
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), expected) == ([], [])


def test_corrected_and_empty_loads_equal_a_rebuild(spark, data_root, scratch):
    staged = _staged(spark, f"{data_root}/sf0.001")
    early = F.col("invoice_date") < F.lit(dt.date(2024, 1, 1))
    corrected = staged.where(~early & (F.month("invoice_date") != 5))
    merge_load(spark, scratch, staged.where(early), "one")
    merge_load(spark, scratch, staged.where(~early), "two")
    merge_load(spark, scratch, staged.limit(0), "none")
    merge_load(spark, scratch, corrected, "two")
    expected = spark_rows(feature_table(staged.where(early).union(corrected)))
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), expected) == ([], [])


def test_a_late_row_recomputes_only_its_customer(spark, data_root, scratch, monkeypatch):
    staged = _staged(spark, f"{data_root}/sf0.001").where("customer_id is not null")
    late = staged.where("invoice_date is not null").orderBy("invoice_date", "order_id").limit(1).collect()
    late = spark.createDataFrame(late, staged.schema)
    merge_load(spark, scratch, staged.exceptAll(late), "most")
    recomputed = []

    def watched(rows, carried=None):
        recomputed.extend(r[0] for r in rows.select("customer_id").distinct().collect())
        return store_history(rows, carried)

    store_history = store.with_customer_history
    monkeypatch.setattr(store, "with_customer_history", watched)
    merge_load(spark, scratch, late, "late")
    assert recomputed == [late.first().customer_id]
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), spark_rows(feature_table(staged))) == ([], [])


def test_a_stopped_merge_is_finished_by_the_next(spark, data_root, scratch, monkeypatch):
    staged = _staged(spark, f"{data_root}/sf0.001")
    early = F.col("invoice_date") < F.lit(dt.date(2024, 1, 1))
    rest = staged.where(~early | F.col("invoice_date").isNull())
    merge_load(spark, scratch, staged.where(early), "first")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        replace, calls = store._replace_months, []
        patch.setattr(store, "_replace_months", lambda *a: stop() if calls else calls.append(replace(*a)))
        with pytest.raises(RuntimeError, match="stopped"):
            merge_load(spark, scratch, rest, "second")
    merge_load(spark, scratch, staged.limit(0), "third")
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), spark_rows(feature_table(staged))) == ([], [])


def test_the_first_load_may_be_empty(spark, data_root, scratch):
    staged = _staged(spark, f"{data_root}/sf0.001")
    merge_load(spark, scratch, staged.limit(0), "none")
    assert stored_features(spark, scratch).count() == 0
    merge_load(spark, scratch, staged, "all")
    assert multiset_diff(spark_rows(stored_features(spark, scratch)), spark_rows(feature_table(staged))) == ([], [])


def test_a_merge_reads_in_small_tasks_and_restores_the_setting(spark, scratch, monkeypatch):
    setting, seen = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(setting)
    monkeypatch.setattr(store, "_merge_load", lambda session, *_: seen.append(int(session.conf.get(setting))))
    merge_load(spark, scratch, spark.range(1), "one")
    assert seen == [store.TASK_BYTES] and spark.conf.get(setting) == before
