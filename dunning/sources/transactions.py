"""The typed transaction table: loading, conforming and writing the payment log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.schema import TRANSACTION_DEFAULTS, TRANSACTION_SCHEMA


def _fitted(column: Column, source: T.DataType, target: T.DataType, name: str) -> Column:
    """``column`` as ``target``; a value that the type would alter fails the query."""
    fitted = column.try_cast(target)
    if isinstance(source, T.StringType):
        wide = {T.DecimalType: "decimal(38,18)", T.IntegerType: "decimal(38,18)", T.DateType: "timestamp_ntz"}.get(type(target))
        unchanged = fitted.isNotNull() if wide is None else fitted.try_cast(wide) == column.try_cast(wide)
    else:
        unchanged = fitted.try_cast(source) == column
    message = F.concat(F.lit(f"{name} does not fit {target.simpleString()}: "), column.cast("string"))
    return F.when(column.isNull() | F.coalesce(unchanged, F.lit(False)), fitted).otherwise(F.raise_error(message))


def conform_transactions(df: DataFrame) -> DataFrame:
    """Give any load of the payment log the typed 18-column layout.

    Columns are matched by name. A column absent from the input gets its
    default in every row (retries 0, chargeback_flag false, otherwise NULL);
    an explicit NULL stays NULL. A value that does not fit its declared type
    fails the load instead of being altered, whatever the session's ANSI
    setting. Nothing is trimmed, repaired or deduplicated.
    """
    present = set(df.columns)
    cols = []
    for field in TRANSACTION_SCHEMA.fields:
        if field.name in present:
            c, source = F.col(field.name), df.schema[field.name].dataType
            if source != field.dataType:
                c = _fitted(c, source, field.dataType, field.name)
        else:
            c = F.lit(TRANSACTION_DEFAULTS.get(field.name)).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster's parallelism.

    A file with a single row group is read by one task, and everything before
    the first shuffle then runs on one core. Large inputs have many splits
    already and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet payment log and conform it to the typed layout."""
    return conform_transactions(spread(spark.read.parquet(path)))


def write_transactions(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the conformed transaction table as Parquet."""
    conform_transactions(df).write.mode(mode).parquet(path)
