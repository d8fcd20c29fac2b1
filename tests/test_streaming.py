import datetime as dt
import os

from pyspark.sql import functions as F

from compare import multiset_diff, spark_rows
from dunning.operators.history import feature_table, staging
from dunning.operators.profiling import monthly_recovery
from dunning.streaming.jobs import ingest, maintain_features, maintain_monthly_recovery, transaction_stream
from dunning.operators.store import stored_features


def _arrive(spark, folder, target, cut_points):
    """Write the log as several files, later files holding older invoices
    (late rows), to arrive one file per micro-batch."""
    raw = spark.read.parquet(f"{folder}/raw_transactions.parquet")
    d = F.col("invoice_date")
    pieces = [d >= F.lit(cut_points[0])]
    for hi, lo in zip(cut_points, cut_points[1:]):
        pieces.append((d < F.lit(hi)) & (d >= F.lit(lo)))
    pieces.append((d < F.lit(cut_points[-1])) | d.isNull())
    for i, cond in enumerate(pieces):
        raw.where(cond).coalesce(1).write.parquet(os.path.join(target, f"part{i}"))
    return raw


def _batches(spark, source, n):
    # Move files one at a time into the watched folder, running the stream after each.
    return [os.path.join(source, f"part{i}") for i in range(n)]


def test_stream_features_handle_late_rows_and_restart(spark, data_root, scratch):
    cuts = [dt.date(2025, 1, 1), dt.date(2023, 6, 1)]
    raw = _arrive(spark, f"{data_root}/sf0.001", f"{scratch}/src", cuts)
    watched = f"{scratch}/watched"
    os.makedirs(watched)
    for i, part in enumerate(_batches(spark, f"{scratch}/src", len(cuts) + 1)):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(watched, f"b{i}-{name}"))
        # Each run resumes from the checkpoint: only the new file is read.
        maintain_features(transaction_stream(spark, watched), f"{scratch}/store", f"{scratch}/ckpt")
    expected = spark_rows(feature_table(staging(raw, view_name=None)))
    assert multiset_diff(spark_rows(stored_features(spark, f"{scratch}/store")), expected) == ([], [])
    # A restart with nothing new changes nothing.
    maintain_features(transaction_stream(spark, watched), f"{scratch}/store", f"{scratch}/ckpt")
    assert multiset_diff(spark_rows(stored_features(spark, f"{scratch}/store")), expected) == ([], [])


def test_stream_monthly_counts_and_ingest(spark, data_root, scratch):
    cuts = [dt.date(2024, 1, 1)]
    raw = _arrive(spark, f"{data_root}/sf0.001", f"{scratch}/src", cuts)
    watched = f"{scratch}/watched"
    os.makedirs(watched)
    for i in range(2):
        part = f"{scratch}/src/part{i}"
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(watched, f"b{i}-{name}"))
        maintain_monthly_recovery(transaction_stream(spark, watched), f"{scratch}/monthly", f"{scratch}/ckpt_m")
        ingest(transaction_stream(spark, watched), f"{scratch}/typed", f"{scratch}/ckpt_t")
    got = spark.read.parquet(f"{scratch}/monthly").select("month", "invoices", "recovered", "unpaid", "recovery_rate")
    expected = monthly_recovery(staging(raw, view_name=None))
    assert multiset_diff(spark_rows(got), spark_rows(expected.select(*got.columns))) == ([], [])
    assert multiset_diff(spark_rows(spark.read.parquet(f"{scratch}/typed")), spark_rows(raw)) == ([], [])
