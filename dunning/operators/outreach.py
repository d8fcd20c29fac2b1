"""Looking into an outreach list: why rows are on it, where it spends its capacity, what past lists were worth."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.functions.numbers import round_half_even
from dunning.operators.model import RecoveryModel, probability
from dunning.operators.scoring import best_k, cents_sum, predict, round_scores, score_rows, value, value_order
from dunning.schema import CAPACITY_K, LABEL, RECOVERY_DAYS

# The effect column of each explained model input.
EFFECTS = {
    "status_effect": "result_status",
    "retries_effect": "retries",
    "history_effect": "customer_prior_success_rate",
    "amount_effect": "amount",
}


def explain_priorities(features: DataFrame, model: RecoveryModel, k: int = CAPACITY_K) -> DataFrame:
    """The k rows flagged for outreach, with what each input adds to their chance.

    An effect is the probability minus the one without that input, where the
    model takes its own fill value instead. Effects come from unrounded
    probabilities and are rounded to 4 places. A missing input has effect 0.
    """
    scored = score_rows(features.withColumn("billed", F.col("amount")), model)
    rows = scored.orderBy(*value_order(scored.columns)).limit(k).withColumn("amount", F.col("billed"))
    for effect, feature in EFFECTS.items():
        without = rows.withColumn("known", F.col(feature)).withColumn(
            feature, F.lit(None).cast(rows.schema[feature].dataType)
        )
        added = F.col("p_recover_30d") - probability(model)
        rows = without.withColumn(effect, round_half_even(added, 4)).withColumn(feature, F.col("known"))
    return round_scores(rows).select("order_id", "customer_id", "p_recover_30d", "ev_recovered", *EFFECTS)


def outreach_by_segment(
    features: DataFrame, model: RecoveryModel, segment: list[str], k: int = CAPACITY_K
) -> DataFrame:
    """Recovery rate of all feature rows beside the scored and flagged ones, per exact value of ``segment``.

    NULL is a value of its own. Counts and sums are 0 where a segment has no such rows.
    """
    scored = score_rows(features, model)
    counts = {
        "invoices": features.groupBy(*segment).agg(
            F.count(F.lit(1)).alias("invoices"), F.sum(LABEL).alias("recovered")
        ),
        "scored": scored.groupBy(*segment).agg(F.count(F.lit(1)).alias("scored_rows")),
        "flagged": best_k(scored, k)
        .groupBy(*segment)
        .agg(
            F.count(F.lit(1)).alias("flagged_rows"),
            cents_sum(F.col("amount")).alias("flagged_amount"),
            cents_sum(F.col("ev_recovered")).alias("flagged_ev"),
        ),
    }
    together = counts["invoices"]
    for part in ("scored", "flagged"):
        together = together.unionByName(counts[part], allowMissingColumns=True)

    def total(name: str, kind: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return (
        together.groupBy(*segment)
        .agg(
            *[total(c, "bigint") for c in ("invoices", "recovered", "scored_rows", "flagged_rows")],
            *[total(c, "double") for c in ("flagged_amount", "flagged_ev")],
        )
        .select(
            *segment,
            "invoices",
            "recovered",
            (F.col("recovered") / F.col("invoices")).alias("recovery_rate"),
            "scored_rows",
            "flagged_rows",
            "flagged_amount",
            "flagged_ev",
        )
    )


def replay_outreach(
    features: DataFrame,
    model: RecoveryModel,
    dates: list[dt.date],
    k: int = CAPACITY_K,
    days: int = RECOVERY_DAYS,
) -> DataFrame:
    """What outreach on past dates would have reached: one row per date.

    Open on a date are the invoices of earlier days that were not paid before
    it. The k with the highest amount times probability are flagged; a row pays
    off when it is paid within ``days`` days, the date itself included. ``lift``
    is the flagged rows' share that pays off over that of all open rows, NULL
    when none does.
    """
    invoiced, paid = F.col("invoice_date"), F.col("payment_date")
    is_open = lambda day: (invoiced < day) & (paid.isNull() | (paid >= day))
    open_on = F.filter(F.array(*map(F.lit, dates)), is_open)
    valued = value(predict(features, model))
    opened = valued.select(F.explode(open_on).alias("as_of"), "payment_date", "amount")
    pays_off = F.coalesce(paid < F.date_add("as_of", days), F.lit(False))
    opened = opened.withColumn("pays_off", pays_off)
    paid_amount = cents_sum(F.when(F.col("pays_off"), F.col("amount")))
    everything = opened.groupBy("as_of").agg(
        F.count(F.lit(1)).alias("open_rows"),
        F.count_if("pays_off").alias("open_paid"),
        paid_amount.alias("open_paid_amount"),
    )
    # Each task passes on its best k rows of a date only, whatever k is.
    best_first = [*value_order(), paid.asc_nulls_last(), F.desc("amount")]
    best = [valued.where(is_open(F.lit(day))).orderBy(*best_first).limit(k).withColumn("as_of", F.lit(day)) for day in dates]
    flagged = (
        reduce(DataFrame.union, [rows.select("as_of", "payment_date", "amount", "ev_recovered") for rows in best])
        .withColumn("pays_off", pays_off)
        .groupBy("as_of")
        .agg(
            F.count(F.lit(1)).alias("flagged_rows"),
            F.sum("ev_recovered").alias("flagged_ev"),
            F.count_if("pays_off").alias("flagged_paid"),
            paid_amount.alias("flagged_paid_amount"),
        )
    )
    calendar = features.sparkSession.createDataFrame([(day,) for day in dates], "as_of date")
    rows = calendar.join(everything, "as_of", "left").join(flagged, "as_of", "left")
    kinds = {
        "open_rows": "bigint",
        "open_paid": "bigint",
        "open_paid_amount": "double",
        "flagged_rows": "bigint",
        "flagged_ev": "double",
        "flagged_paid": "bigint",
        "flagged_paid_amount": "double",
    }
    rows = rows.select("as_of", *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in kinds.items()])
    lift = (F.col("flagged_paid") / F.col("flagged_rows")) / (F.col("open_paid") / F.col("open_rows"))
    return rows.withColumn("lift", F.when(F.col("open_paid") > 0, lift))
