"""Batch scoring jobs: predict, value, rank, flag, report and export.

Every job here reads the payment log of a data folder, builds the feature
table, and scores it with the folder's already-trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.operators import scoring as S
from dunning.operators.model import RecoveryModel, member_outputs, probability
from dunning.operators.scan import scratch_path
from dunning.plans import inputs
from dunning.schema import CAPACITY_CHOICES, CAPACITY_K, LABEL, REPORT_COLUMNS
from dunning.sources.exports import write_priority_csv


# What ranking, reports and KPIs need; nothing else is sorted or written.
SCORED_COLUMNS = [c for c in REPORT_COLUMNS if c not in ("p_recover_30d", "ev_recovered", "priority_flag")] + [LABEL]


def valued_unpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows to score with the delivered model's unrounded scores, not ranked."""
    scored = S.score_rows(inputs.features(spark, data_dir), inputs.fixed_model(spark, data_dir))
    return scored.select(*SCORED_COLUMNS, "p_recover_30d", "ev_recovered")


def scored_unpaid(
    spark: SparkSession, data_dir: str, k: int = CAPACITY_K, model: RecoveryModel | None = None
) -> DataFrame:
    """All scored rows (unpaid, or all when none is unpaid) with the report
    columns and label, rounded scores, priority_flag, rank and export_position."""
    model = model or inputs.fixed_model(spark, data_dir)
    return S.score_and_flag(inputs.features(spark, data_dir), model, k, keep=SCORED_COLUMNS)


def score_unpaid_invoices(
    spark: SparkSession,
    data_dir: str,
    k: int = CAPACITY_K,
    out_dir: str | None = None,
    model: RecoveryModel | None = None,
) -> DataFrame:
    """Batch-score unpaid invoices, flag the best K and export the report.

    Stops with an error naming every missing model feature. Writes all scored
    rows as CSV in export order to ``out_dir`` (created if missing; a new
    folder under the checkpoint folder by default). Returns the report
    columns with export_position.
    """
    scored = scored_unpaid(spark, data_dir, k, model)
    write_priority_csv(scored, out_dir or scratch_path(spark, "exports"))
    return scored.select(*REPORT_COLUMNS, "export_position")


def predict_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row's unrounded probability of recovery within 30 days."""
    model = inputs.fixed_model(spark, data_dir)
    rows = inputs.features(spark, data_dir)
    return rows.select("order_id", "customer_id", "invoice_date", probability(model).alias("p_recover_30d"))


def member_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's margin, raw and calibrated probability for every feature
    row. Rows are expanded by the (small, fixed) member count, never joined."""
    model = inputs.fixed_model(spark, data_dir)
    rows = inputs.features(spark, data_dir)
    exploded = rows.select("order_id", "customer_id", "invoice_date", F.explode(member_outputs(model)).alias("m"))
    return exploded.select("order_id", "customer_id", "invoice_date", "m.*")


def rank_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpaid invoices ranked by unrounded expected value, with a global rank."""
    ranked = S.rank_by_value(valued_unpaid(spark, data_dir).drop(LABEL))
    return ranked.select("order_id", "customer_id", "amount", "p_recover_30d", "ev_recovered", "rank")


def flag_top_k(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Every scored row with its rank and priority_flag (1 for the first K)."""
    ranked = S.rank_by_value(valued_unpaid(spark, data_dir).drop(LABEL))
    return S.flag_top_k(ranked, k).select("order_id", "customer_id", "ev_recovered", "rank", "priority_flag")


def capacity_cutoff(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """The effective capacity min(K, n) and the value of the last row within it."""
    model = inputs.fixed_model(spark, data_dir)
    return S.capacity_cutoff(S.score_rows(inputs.features(spark, data_dir), model), k)


def capacity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged amount, value and mean probability for every allowed capacity."""
    model = inputs.fixed_model(spark, data_dir)
    return S.capacity_curve(S.score_rows(inputs.features(spark, data_dir), model), CAPACITY_CHOICES)


def outreach_worklist(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """The flagged invoices for the outreach team, best rounded value first."""
    return S.worklist(S.best_k(valued_unpaid(spark, data_dir), k), k).select(*REPORT_COLUMNS, "position")


def recovery_kpis(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Outreach KPIs of a batch scoring run."""
    return S.outreach_kpis(valued_unpaid(spark, data_dir), k)


def top_k_totals_by_currency(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Flagged totals per currency."""
    return S.totals_by_currency(S.best_k(valued_unpaid(spark, data_dir), k))
