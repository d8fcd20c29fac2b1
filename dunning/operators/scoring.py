"""Scoring, valuing and prioritising invoices for outreach.

Order of steps, as the outreach report needs it: select the rows to score,
predict, value (amount times probability), rank by value, flag the best K,
and only then round for display. Ranking and flagging use the unrounded
value; KPIs use the rounded one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dunning.functions.numbers import coerce_amount, round_half_even
from dunning.operators.model import RecoveryModel, probability, require_features
from dunning.operators.scan import global_rank
from dunning.operators.table_model import TableModel, with_probability
from dunning.schema import CAPACITY_K, LABEL, REPORT_COLUMNS

# Columns that break remaining ties, so reruns rank equal-value rows the same way.
TIE_BREAK = ["customer_id", "provider", "payment_method", "currency", "country", "device", "retries", "p_recover_30d"]


def value_order(columns: list[str] | None = None) -> list[Column]:
    """Ranking order: unrounded expected value descending, then order_id with
    NULL last; with ``columns`` (a frame's columns) the report columns present
    then break the remaining ties, so reruns agree."""
    order = [F.col("ev_recovered").desc(), F.col("order_id").asc_nulls_last()]
    if columns is not None:
        order += [F.col(c).asc_nulls_last() for c in TIE_BREAK if c in columns]
    return order


def rows_to_score(df: DataFrame, scope: str = "unpaid") -> DataFrame:
    """The invoices to score.

    With ``scope='unpaid'``, the rows without a payment_date; when there are
    none, or the input has no payment_date column, every row. With
    ``scope='all'``, every row. Only one tiny probe job looks for an unpaid row.
    """
    if scope == "all" or "payment_date" not in df.columns:
        return df
    if scope != "unpaid":
        raise ValueError(f"scope must be 'unpaid' or 'all', not {scope!r}")
    unpaid = df.where(F.col("payment_date").isNull())
    return df if unpaid.isEmpty() else unpaid


def predict(df: DataFrame, model: RecoveryModel | TableModel, name: str = "p_recover_30d") -> DataFrame:
    """Add the model's unrounded probability; stops if a feature column is missing."""
    require_features(df, model)
    if isinstance(model, TableModel):
        return with_probability(df, model, name)
    return df.withColumn(name, probability(model))


def value(df: DataFrame, amount_from_text: bool = False) -> DataFrame:
    """Replace amount by a double (NULL or non-numeric as 0) and add
    ev_recovered = amount * unrounded probability.

    Amounts of different currencies are not converted: values are compared
    and summed as plain numbers.
    """
    valued = df.withColumn("amount", coerce_amount("amount", from_text=amount_from_text))
    return valued.withColumn("ev_recovered", F.col("amount") * F.col("p_recover_30d"))


def score_rows(df: DataFrame, model: RecoveryModel | TableModel, scope: str = "unpaid") -> DataFrame:
    """Select, predict and value: the scored rows before ranking."""
    return value(predict(rows_to_score(df, scope), model))


def rank_by_value(scored: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based, by unrounded ev_recovered descending, then
    order_id ascending with NULL last. Computed with a distributed global
    sort, never a single-partition window."""
    return global_rank(scored, value_order(scored.columns), "rank")


def flag_top_k(ranked: DataFrame, k: int = CAPACITY_K) -> DataFrame:
    """priority_flag = 1 for the first min(k, n) ranks, else 0. No row is dropped.

    This equals flagging rows above the K-th value, plus rows equal to it
    within the first K positions.
    """
    return ranked.withColumn("priority_flag", (F.col("rank") <= k).cast("int"))


def capacity_cutoff(scored: DataFrame, k: int = CAPACITY_K) -> DataFrame:
    """One row: k_requested, k_effective = min(k, n) and cutoff_ev, the
    unrounded value at rank k_effective (NULL when nothing is scored).

    Only the top k rows are kept per partition and merged, so the cost does
    not depend on a full sort.
    """
    top = scored.select("ev_recovered", "order_id").orderBy(*value_order()).limit(k)
    return top.agg(
        F.lit(k).cast("int").alias("k_requested"),
        F.count(F.lit(1)).cast("bigint").alias("k_effective"),
        F.min("ev_recovered").alias("cutoff_ev"),
    )


def round_scores(df: DataFrame) -> DataFrame:
    """Probability to 4 places and value to 2, half to even on the double."""
    return df.withColumn("p_recover_30d", round_half_even("p_recover_30d", 4)).withColumn(
        "ev_recovered", round_half_even("ev_recovered", 2)
    )


def score_and_flag(
    features: DataFrame,
    model: RecoveryModel | TableModel,
    k: int = CAPACITY_K,
    scope: str = "unpaid",
    keep: list[str] | None = None,
) -> DataFrame:
    """Score, rank, flag and round.

    Returns every scored row with its input columns (only ``keep`` when
    given, which narrows what the global sort moves and writes), the rounded
    p_recover_30d and ev_recovered, priority_flag, rank and export_position.
    Flagged rows are exactly ranks 1..K and rounding never reverses an order,
    so ordering by (flag desc, rounded value desc, rank) is the rank order
    itself: export_position equals rank and needs no second sort.
    """
    scored = score_rows(features, model, scope)
    if keep is not None:
        scored = scored.select(*[c for c in keep if c in scored.columns], "p_recover_30d", "ev_recovered")
    ranked = rank_by_value(scored)
    flagged = flag_top_k(ranked, k)
    return round_scores(flagged).withColumn("export_position", F.col("rank"))


def report(scored: DataFrame, strict: bool = True) -> DataFrame:
    """The report columns; with ``strict=False`` only those present."""
    cols = [c for c in REPORT_COLUMNS if strict or c in scored.columns]
    return scored.select(*cols)


def worklist(scored: DataFrame, k: int = CAPACITY_K, position: str = "position") -> DataFrame:
    """The flagged rows for the outreach team, best rounded value first (ties
    by rank), at most k, numbered from 1. At most k rows reach the final
    numbering, so its single window is bounded by k."""
    top = scored.where(F.col("priority_flag") == 1).orderBy(F.col("ev_recovered").desc(), F.col("rank").asc()).limit(k)
    w = Window.orderBy(F.col("ev_recovered").desc(), F.col("rank").asc())
    return top.withColumn(position, F.row_number().over(w).cast("bigint"))


def cents_sum(c: Column) -> Column:
    """Sum cent values exactly (as decimals) so the total does not depend on
    the order in which partitions are combined."""
    return F.sum(c.cast("decimal(38,2)"))


def best_k(scored: DataFrame, k: int = CAPACITY_K) -> DataFrame:
    """The rows that :func:`flag_top_k` would flag, with their rank and rounded
    scores. Each task keeps its best k rows only, so nothing is sorted whole."""
    order = value_order(scored.columns)
    top = scored.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))  # k rows at most
    return round_scores(ranked.withColumn("priority_flag", F.lit(1)))


def rank_customers(scored: DataFrame, k: int = CAPACITY_K) -> DataFrame:
    """Customers by what their scored invoices are worth together, the first k flagged for a call.

    Sums are exact, over values rounded to cents. Ties go to the smaller
    customer_id. Rows without a customer are left out, as nobody can be called.
    """
    customers = round_scores(scored).where("customer_id is not null").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[cents_sum(F.col(c)).cast("decimal(24,2)").alias(c) for c in ("amount", "ev_recovered")],
    )
    ranked = global_rank(customers, [F.col("ev_recovered").desc(), F.col("customer_id").asc()], "call_rank")
    return ranked.withColumn("call_flag", (F.col("call_rank") <= k).cast("int"))


def outreach_kpis(scored: DataFrame, k: int = CAPACITY_K, label: str = LABEL) -> DataFrame:
    """One row of outreach KPIs over scored, not yet ranked rows.

    scored_rows, flagged_rows, mean_probability (mean rounded probability),
    flagged_amount and flagged_ev (0 when nothing is flagged), base_rate and
    top_rate (mean label over scored and flagged rows with a label) and lift
    = top_rate / base_rate, NULL when base_rate is 0 or NULL.
    """
    y = F.col(label).cast("double") if label in scored.columns else F.lit(None).cast("double")
    everything = round_scores(scored).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored_rows"),
        F.avg("p_recover_30d").alias("mean_probability"),
        F.avg(y).alias("base_rate"),
    )
    flagged = best_k(scored, k).agg(
        F.count(F.lit(1)).cast("bigint").alias("flagged_rows"),
        F.coalesce(cents_sum(F.col("amount")), F.lit(0)).cast("double").alias("flagged_amount"),
        F.coalesce(cents_sum(F.col("ev_recovered")), F.lit(0)).cast("double").alias("flagged_ev"),
        F.avg(y).alias("top_rate"),
    )
    return everything.crossJoin(flagged).select(  # one row each
        "scored_rows",
        "flagged_rows",
        "mean_probability",
        "flagged_amount",
        "flagged_ev",
        "base_rate",
        "top_rate",
        F.when(F.col("base_rate") != 0, F.col("top_rate") / F.col("base_rate")).alias("lift"),
    )


def totals_by_currency(scored: DataFrame) -> DataFrame:
    """Flagged rows, amount and rounded value per exact currency text (NULL is
    its own group), since the headline totals mix currencies."""
    return (
        scored.where(F.col("priority_flag") == 1)
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flagged_rows"),
            cents_sum(F.col("amount")).cast("double").alias("flagged_amount"),
            cents_sum(F.col("ev_recovered")).cast("double").alias("flagged_ev"),
        )
    )


def capacity_curve(scored: DataFrame, capacities: tuple[int, ...]) -> DataFrame:
    """What each capacity k would capture: flagged_rows = min(k, n), and the
    amount, unrounded value and mean probability over ranks 1..k.

    Only the best max(capacities) rows are needed; they are taken with a
    bounded top-k, so the running sums run over at most that many rows.
    """
    spark = scored.sparkSession
    kmax = max(capacities)
    top = scored.select("order_id", "amount", "p_recover_30d", "ev_recovered").orderBy(*value_order()).limit(kmax)
    upto = Window.orderBy(*value_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cumulative = top.select(
        F.row_number().over(Window.orderBy(*value_order())).alias("r"),
        F.sum("amount").over(upto).alias("flagged_amount"),
        F.sum("ev_recovered").over(upto).alias("flagged_ev"),
        F.avg("p_recover_30d").over(upto).alias("mean_probability"),
    )
    n = scored.count()
    ks = spark.createDataFrame([(k, min(k, n)) for k in capacities], "k int, flagged_rows bigint")
    joined = ks.join(F.broadcast(cumulative), ks["flagged_rows"] == cumulative["r"], "left")
    return joined.select(
        "k",
        F.col("flagged_rows").cast("bigint").alias("flagged_rows"),
        F.coalesce("flagged_amount", F.lit(0.0)).alias("flagged_amount"),
        F.coalesce("flagged_ev", F.lit(0.0)).alias("flagged_ev"),
        "mean_probability",
    )
