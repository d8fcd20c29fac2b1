"""Input tables of a data folder and the frames every job derives from them.

A data folder holds ``raw_transactions.parquet`` (the payment log),
``uploaded_invoices.parquet`` (a feature file uploaded as text) and
``model_members.parquet`` (the already-trained three-member model).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.operators.history import FEATURE_VIEW, feature_table, staging
from dunning.operators.model import RecoveryModel, model_from_members
from dunning.schema import EXTRACTED_AT, TRAIN_CUTOFF
from dunning.sources.transactions import read_transactions


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed payment log."""
    return read_transactions(spark, table_path(data_dir, "raw_transactions"))


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged payment log with the recomputed label."""
    return staging(transactions(spark, data_dir))


_FEATURES: dict[tuple, tuple[tuple, DataFrame]] = {}


def _file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of each file of a table."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


def features(spark: SparkSession, data_dir: str, as_of: dt.datetime = EXTRACTED_AT) -> DataFrame:
    """The invoice feature table, built once per session and state of the log
    and persisted, because training, scoring and profiling all read it, often
    more than once in one job. When the log's files change, the table is built
    anew. It is also the temporary view ``feature_view``."""
    key = (spark.sparkContext.applicationId, data_dir, as_of)
    state = _file_state(spark, table_path(data_dir, "raw_transactions"))
    built, table = _FEATURES.get(key, (None, None))
    if built != state:
        if table is not None:
            table.unpersist()
        table = feature_table(staged_transactions(spark, data_dir), as_of).persist(StorageLevel.MEMORY_AND_DISK)
        _FEATURES[key] = (state, table)
    table.createOrReplaceTempView(FEATURE_VIEW)
    return table


def forget_features() -> None:
    """Unpersist and forget every feature table built so far."""
    for _, table in _FEATURES.values():
        table.unpersist()
    _FEATURES.clear()


def training_rows(feature_rows: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Invoices dated before the cutoff (NULL dates excluded)."""
    return feature_rows.where(F.col("invoice_date") < F.lit(cutoff))


def test_rows(feature_rows: DataFrame, cutoff: dt.date = TRAIN_CUTOFF) -> DataFrame:
    """Invoices dated on or after the cutoff (NULL dates excluded)."""
    return feature_rows.where(F.col("invoice_date") >= F.lit(cutoff))


def member_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "model_members"))


def fixed_model(spark: SparkSession, data_dir: str) -> RecoveryModel:
    """The already-trained model of the data folder."""
    return model_from_members(member_table(spark, data_dir))
