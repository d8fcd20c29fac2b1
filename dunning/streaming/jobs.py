"""Structured Streaming jobs over the payment log.

Each job reads new Parquet files of the log as they arrive, keeps its state
and progress in a checkpoint folder, and writes to a sink that is safe to
replay: the file sink (exactly-once by its own log), or ``foreachBatch``
writes that replace whole folders keyed by the micro-batch, so a batch
retried after a failure overwrites rather than doubles.

The maintenance functions take a ``trigger`` (keyword arguments of
``DataStreamWriter.trigger``); the default ``availableNow`` processes
everything that has arrived and stops, which is how the registered jobs run
and return the resulting table. With a processing-time trigger the query keeps
running and is returned to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dunning.operators.history import staging
from dunning.operators.model import RecoveryModel
from dunning.operators.profiling import monthly_recovery
from dunning.operators.scan import scratch_path, temporary_tables
from dunning.operators.scoring import score_and_flag
from dunning.operators.store import merge_load, stored_features
from dunning.plans import inputs
from dunning.plans.scoring import SCORED_COLUMNS
from dunning.schema import CAPACITY_K, EXTRACTED_AT, REPORT_COLUMNS
from dunning.sources.transactions import conform_transactions


def transaction_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """The payment log as a stream of conformed rows from the Parquet files in
    ``folder`` whose names match ``file_glob``; each new file is new input."""
    reader = spark.readStream.option("pathGlobFilter", file_glob)
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = reader.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_transactions(reader.parquet(folder))


AVAILABLE_NOW = {"availableNow": True}


def _run(writer, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    trigger = trigger or AVAILABLE_NOW
    query = writer.trigger(**trigger).start(path) if path else writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def ingest(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append conformed rows to a Parquet table; restarts resume from the checkpoint."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return _run(writer, trigger, table)


def maintain_monthly_recovery(
    stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep per-month recovery counts; each batch replaces the months it changed."""
    counts = monthly_recovery(staging(stream, view_name=None))

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month")
            .parquet(table)
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, trigger)


def maintain_features(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    as_of: dt.datetime = EXTRACTED_AT,
    after_batch=None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the feature store as its own load; late
    rows recompute their customers' later rows (see ``dunning.operators.store``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merge_load(spark, store, staging(batch, view_name=None), f"batch-{batch_id}", as_of)
        if after_batch is not None:
            after_batch(spark, batch_id)

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's payment log as a stream: a table stored as a folder of
    part files is watched directly; a single file is watched in its folder."""
    table = inputs.table_path(data_dir, "raw_transactions")
    if _is_directory(spark, table):
        return transaction_stream(spark, table)
    return transaction_stream(spark, data_dir, "raw_transactions.parquet")


def stream_conform_transactions(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ingest the log continuously into the typed transaction table."""
    out = out or scratch_path(spark, "stream_transactions")
    ingest(_log_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/table")


def stream_recovery_by_month(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Monthly recovery counts kept current as rows arrive."""
    out = out or scratch_path(spark, "stream_monthly")
    maintain_monthly_recovery(_log_stream(spark, data_dir), f"{out}/table", f"{out}/_checkpoint")
    table = spark.read.parquet(f"{out}/table")
    return table.select("month", "invoices", "recovered", "unpaid", "recovery_rate")


def stream_feature_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The feature table maintained continuously, late rows included."""
    out = out or scratch_path(spark, "stream_features")
    maintain_features(_log_stream(spark, data_dir), f"{out}/store", f"{out}/_checkpoint")
    return stored_features(spark, f"{out}/store")


def maintain_scores(
    stream: DataFrame,
    out: str,
    model: RecoveryModel,
    k: int = CAPACITY_K,
    trigger: dict | None = None,
) -> list[str]:
    """Keep outreach scores current: each batch is merged into the feature
    store under ``out``, then the unpaid rows seen so far are rescored, the top
    K re-flagged, and the report published to ``out/published/batch=<id>``.
    Returns the folders published by this run, oldest first."""
    published: list[str] = []

    def publish(session: SparkSession, batch_id: int) -> None:
        path = f"{out}/published/batch={batch_id}"
        with temporary_tables():
            scored = score_and_flag(stored_features(session, f"{out}/store"), model, k, keep=SCORED_COLUMNS)
            scored.select(*REPORT_COLUMNS, "export_position").write.mode("overwrite").parquet(path)
        published.append(path)

    maintain_features(stream, f"{out}/store", f"{out}/_checkpoint", after_batch=publish, trigger=trigger)
    return published


def stream_unpaid_scores(
    spark: SparkSession,
    data_dir: str,
    k: int = CAPACITY_K,
    out: str | None = None,
    model: RecoveryModel | None = None,
) -> DataFrame:
    """Outreach scores kept current as the log arrives; returns the latest
    published report (rescoring the store when no new batch arrived)."""
    out = out or scratch_path(spark, "stream_scores")
    model = model or inputs.fixed_model(spark, data_dir)
    published = maintain_scores(_log_stream(spark, data_dir), out, model, k)
    if published:
        return spark.read.parquet(published[-1])
    return score_and_flag(stored_features(spark, f"{out}/store"), model, k).select(*REPORT_COLUMNS, "export_position")
