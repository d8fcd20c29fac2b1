"""An incrementally maintained feature table.

Layout of a store folder:

* ``transactions/load=<id>/`` - the staged rows of each load, the source of truth;
* ``features/invoice_month=<first day>/`` - the feature table, one folder per
  invoice month (NULL dates in their own folder);
* ``pending/`` - the months a merge is about to replace; empty between merges.

A customer's history only flows forward in time, so a load can change feature
rows only of the customers it names, and of each only from that customer's
first date in the load on. Merging a load therefore:

1. recomputes the features of those rows alone, carrying in each customer's
   counts from before;
2. copies the other rows of the same months from the stored feature table, and
   writes both to ``pending``;
3. writes the load to its own ``load=<id>`` folder (replacing that folder, so a
   rerun does not double it);
4. replaces exactly those month folders (dynamic partition overwrite).

A merge that stops before step 2 is complete has changed nothing. One that stops
later is finished by the next merge, whose first step is to replace the months
that lie in ``pending``; send the stopped load again to be sure it is stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.operators.history import _feature_columns, with_customer_history
from dunning.operators.scan import stable, temporary_tables
from dunning.schema import EXTRACTED_AT, FEATURE_COLUMNS, FEATURE_SCHEMA, SUCCESS_STATUS

_BY_MONTH = T.StructType([*FEATURE_SCHEMA.fields, T.StructField("invoice_month", T.DateType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def stored_features(spark: SparkSession, store: str) -> DataFrame:
    """The store's feature table in the 22-column layout."""
    return spark.read.schema(_BY_MONTH).parquet(f"{store}/features").select(*FEATURE_COLUMNS)


#: Bytes of a table's files that one task reads at most during a merge.
TASK_BYTES = 32 << 20


@contextmanager
def _small_tasks(spark: SparkSession) -> Iterator[None]:
    """Read at most :data:`TASK_BYTES` in one task inside the ``with`` block.

    A task sorts its rows by month to write them, and rows take more than ten
    times as much memory as in a file.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(TASK_BYTES, spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def merge_load(
    spark: SparkSession, store: str, staged_load: DataFrame, load_id: str, as_of: dt.datetime = EXTRACTED_AT
) -> None:
    """Merge one load of staged transactions into the store (see module notes).

    A load sent again under its id replaces the earlier one, also when it has
    fewer rows, other months or none at all.
    """
    with temporary_tables(), _small_tasks(spark):
        _replace_months(spark, store)
        _merge_load(spark, store, stable(staged_load, "load"), load_id, as_of)
        _replace_months(spark, store)


def _merge_load(spark: SparkSession, store: str, load: DataFrame, load_id: str, as_of: dt.datetime) -> None:
    transactions = f"{store}/transactions"
    changed, kept, emptied = load, None, []
    carried, month = None, F.trunc("invoice_date", "month")
    if _exists(spark, transactions):
        stored = spark.read.schema(T.StructType([*load.schema.fields, T.StructField("load", T.StringType())])).parquet(transactions)
        replaced = stored.where(F.col("load") == load_id).drop("load")
        everything = stored.where(F.col("load") != load_id).drop("load").unionByName(load)
        customers = stable(
            load.unionByName(replaced).groupBy(F.col("customer_id").alias("_customer")).agg(F.min("invoice_date").alias("_from")), "customers"
        )
        same_customer = F.col("customer_id").eqNullSafe(F.col("_customer"))
        # Undated rows come last in a customer's history, so they are always among the later ones.
        later = F.coalesce(F.col("invoice_date") >= F.col("_from"), F.col("invoice_date").isNull())
        theirs = everything.join(customers, same_customer)
        changed = theirs.where(later).select(*load.columns)
        carried = (
            theirs.where(~later & F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.count(F.lit(1)).alias("prev_total_cnt"),
                F.count_if(F.col("result_status") == SUCCESS_STATUS).alias("prev_success_cnt"),
            )
        )
        months = [r[0] for r in changed.select(month).union(replaced.select(month)).distinct().collect()]
        touched = F.col("invoice_month").isin([m for m in months if m is not None])
        if None in months:
            touched = F.col("invoice_month").isNull() | touched
        table = spark.read.schema(_BY_MONTH).parquet(f"{store}/features")
        kept = table.where(touched).join(customers, same_customer & later, "left_anti")
    with_history = with_customer_history(changed, carried)
    rows = with_history.select(*_feature_columns(with_history, as_of)).withColumn("invoice_month", month)
    if kept is not None:
        rows = rows.unionByName(kept)
    pending = f"{store}/pending"
    rows.write.mode("overwrite").partitionBy("invoice_month").parquet(pending)
    if kept is not None:
        left = {r[0] for r in spark.read.schema(_BY_MONTH).parquet(pending).select("invoice_month").distinct().collect()}
        emptied = [m for m in months if m not in left]
    for day in emptied:  # no row is left there to replace the month with
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        spark.createDataFrame([], FEATURE_SCHEMA).write.mode("overwrite").parquet(f"{store}/features/invoice_month={name}")
    load.write.mode("overwrite").parquet(f"{transactions}/load={load_id}")


def _replace_months(spark: SparkSession, store: str) -> None:
    """Put the months of ``pending`` in the place of the stored ones, then empty it."""
    pending, features = f"{store}/pending", f"{store}/features"
    if not _exists(spark, f"{pending}/_SUCCESS"):  # Spark's mark of a complete write
        return
    months = spark.read.schema(_BY_MONTH).parquet(pending)
    if _exists(spark, features) and months.isEmpty():
        return
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("invoice_month").parquet(features)
    spark.createDataFrame([], _BY_MONTH).write.mode("overwrite").parquet(pending)
