"""How far the invoices of a month have moved from the training data, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.operators.quantiles import covering_values
from dunning.operators.scan import stable

BANDS = 10


def _band(feature: str, edges: list[float]) -> Column:
    """How many edges lie below the value, as text; NULL stays NULL."""
    below = sum((F.when(F.col(feature).cast("double") > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    return F.when(F.col(feature).isNotNull(), below.cast("string"))


def monthly_drift(train: DataFrame, later: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Population stability index of each feature, per calendar month of ``later``, against ``train``.

    Rows fall into groups by their category, or by the training decile of a
    numeric value; NULL is a group of its own. With p and q the shares of a group
    in training and in the month, each smoothed by half a row a group, drift is
    the sum of (q - p) * ln(q / p) over the groups of either. It is never
    negative, and 0 when nothing moved. ``rows`` counts the month's rows.
    """
    edges = covering_values(train, numeric, BANDS)
    groups = {f: _band(f, edges[f]) for f in numeric} | {f: F.col(f) for f in categorical}
    entries = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), g.alias("group")) for f, g in groups.items()]))
    month = F.trunc("invoice_date", "month").alias("month")
    in_month = later.select(month, entries).groupBy("month", "feature", "group").agg(F.count(F.lit(1)).alias("new"))
    in_month = stable(in_month, "drift")
    in_train = train.select(entries).groupBy("feature", "group").agg(F.count(F.lit(1)).alias("old"))
    months = [r.month for r in in_month.select("month").distinct().collect()]  # calendar months
    if not months:
        return in_month.selectExpr("month", "feature", "new as rows", "0D as drift")
    in_train = in_train.withColumn("month", F.explode(F.array(*map(F.lit, months))))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).alias(name)

    counts = in_month.unionByName(in_train, allowMissingColumns=True).groupBy("month", "feature", "group")
    counts = stable(counts.agg(total("old"), total("new")), "drift")
    sizes = counts.groupBy("month", "feature").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("rows"), F.count(F.lit(1)).alias("groups")
    )
    p = (F.col("old") + 0.5) / (F.col("old_rows") + F.col("groups") / 2)
    q = (F.col("new") + 0.5) / (F.col("rows") + F.col("groups") / 2)
    return (
        counts.join(sizes, ["month", "feature"])
        .groupBy("month", "feature", "rows")
        .agg(F.sum((q - p) * F.log(q / p)).alias("drift"))
    )
