"""Category values as a table: counting them, and looking up what belongs to them.

Providers and gateway results grow with the data, so their values never become
literals of a plan. Each value is a row, and rows find theirs by a join that
neither a frequent value nor a long vocabulary can overload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.operators.scan import global_rank, stable
from dunning.schema import CATEGORICAL_FEATURES

#: A feature's values are broadcast up to this size, beyond it only the frequent ones.
BROADCAST_BYTES = 8 << 20
#: A value is frequent when it holds one row in this many; so there are at most as many frequent values.
FREQUENT = 1000


def category_table(train: DataFrame, features: list[str] = CATEGORICAL_FEATURES, folds: int = 0) -> DataFrame:
    """(feature, value, rows) for every distinct non-NULL value, and with ``folds``
    an array ``held`` of how many of these rows lie in each ``fold``."""
    keep = ["fold"] if folds else []
    long = train.select(*keep, *features).unpivot(keep, features, "feature", "value").where(F.col("value").isNotNull())
    held = [F.array(*[F.count_if(F.col("fold") == i) for i in range(folds)]).alias("held")] if folds else []
    return long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"), *held)


def coded_vocabulary(train: DataFrame, features: list[str] = CATEGORICAL_FEATURES, folds: int = 0) -> DataFrame:
    """:func:`category_table` with a ``code`` from 0 for each value, the most frequent first."""
    order = [F.col("rows").desc(), F.col("feature").asc(), F.col("value").asc()]
    ranked = global_rank(category_table(train, features, folds), order, "code")
    return stable(ranked.withColumn("code", F.col("code") - 1), "vocabulary")


def look_up(rows: DataFrame, table: DataFrame, features: list[str], found: str, prefix: str, row_bytes: int = 64) -> DataFrame:
    """For each feature, add ``prefix`` + feature: the column ``found`` of the row of ``table`` with its value.

    ``table`` has one row for each (feature, value) and their number of ``rows``; beside
    its value a row takes ``row_bytes`` at most.
    NULL and unknown values find NULL. Short vocabularies are broadcast. Of long
    ones only the frequent values are; rows with other values are joined by value,
    and rows that are done are spread evenly over that join's tasks.
    """
    size = F.sum(F.octet_length("value") + row_bytes)
    sizes = {r["feature"]: r for r in table.groupBy("feature").agg(size.alias("size"), F.sum("rows").alias("rows")).collect()}
    for feature in features:
        name = prefix + feature
        if feature not in sizes:
            rows = rows.withColumn(name, F.lit(None).cast(table.schema[found].dataType))
            continue
        own = table.where(F.col("feature") == feature)
        near = own if sizes[feature]["size"] <= BROADCAST_BYTES else own.where(F.col("rows") * FREQUENT >= sizes[feature]["rows"])
        near = near.select(F.col("value").alias("_near"), F.col(found).alias(name))
        columns = rows.columns
        rows = rows.join(F.broadcast(near), F.col(feature) == F.col("_near"), "left")
        if sizes[feature]["size"] > BROADCAST_BYTES:
            open_value = F.when(F.col("_near").isNull(), F.col(feature))
            spread = F.when(open_value.isNull(), 1 + F.pmod(F.xxhash64(*columns), F.lit(FREQUENT))).otherwise(0)
            rows = rows.withColumn("_open", open_value).withColumn("_spread", spread)
            far = own.where(F.col("rows") * FREQUENT < sizes[feature]["rows"]).select(
                F.col("value").alias("_far"), F.lit(0).cast("bigint").alias("_whole"), F.col(found).alias("_found")
            )
            far = far.hint("merge")
            rows = rows.join(far, (F.col("_open") == F.col("_far")) & (F.col("_spread") == F.col("_whole")), "left")
            rows = rows.withColumn(name, F.coalesce(name, "_found"))
        rows = rows.select(*columns, name)
    return rows
