"""Jobs of the interactive scoring tool over an uploaded feature file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunning.operators import scoring as S
from dunning.operators.model import RecoveryModel, feature_check, require_features
from dunning.operators.scan import scratch_path
from dunning.plans import inputs
from dunning.plans.scoring import SCORED_COLUMNS
from dunning.schema import CAPACITY_CHOICES, CAPACITY_K, LABEL, REPORT_COLUMNS
from dunning.sources.exports import write_scored_csv
from dunning.sources.uploads import read_uploaded_features as read_upload


def uploaded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_upload(spark, inputs.table_path(data_dir, "uploaded_invoices"))


def read_uploaded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uploaded feature file typed into the 22-column layout, no row dropped."""
    return uploaded_features(spark, data_dir)


def check_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, position, present) for the 15 model features against the upload.
    Scoring itself stops with one error naming every missing feature."""
    model = inputs.fixed_model(spark, data_dir)
    rows = feature_check(uploaded_features(spark, data_dir), model)
    return spark.createDataFrame(rows, "feature string, position int, present boolean")


def valued_upload(upload: DataFrame, model: RecoveryModel, k: int = CAPACITY_K) -> DataFrame:
    """The upload's unpaid rows (parsed payment_date NULL, or all when none is)
    with unrounded scores, not ranked. Stops when a model feature is missing or
    when the tool does not offer the capacity ``k``."""
    if k not in CAPACITY_CHOICES:
        raise ValueError(f"capacity must be one of 50, 100, ..., 2000, not {k}")
    require_features(upload, model)
    scored = S.score_rows(upload, model)
    return scored.select(*[c for c in SCORED_COLUMNS if c in scored.columns], "p_recover_30d", "ev_recovered")


def _valued(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    return valued_upload(uploaded_features(spark, data_dir), inputs.fixed_model(spark, data_dir), k)


def export_upload(upload: DataFrame, model: RecoveryModel, path: str, k: int = CAPACITY_K) -> DataFrame:
    """Rank and flag an upload's scored rows, write them all to ``path`` as CSV
    in rank order, and return them."""
    flagged = S.round_scores(S.flag_top_k(S.rank_by_value(valued_upload(upload, model, k)), k))
    scored = flagged.select(*[c for c in (*REPORT_COLUMNS, LABEL, "rank") if c in flagged.columns])
    write_scored_csv(scored, path, "rank")
    return scored


def score_uploaded_invoices(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """Every scored upload row: report columns, parsed label and rank, also written as CSV."""
    path = scratch_path(spark, "scored_invoices_upload")
    return export_upload(uploaded_features(spark, data_dir), inputs.fixed_model(spark, data_dir), path, k)


def uploaded_kpis(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """The tool's KPIs for the upload, lift measured against its own labels."""
    return S.outreach_kpis(_valued(spark, data_dir, k), k)


def uploaded_worklist(spark: SparkSession, data_dir: str, k: int = CAPACITY_K) -> DataFrame:
    """The upload's flagged invoices, best value first, at most K."""
    return S.worklist(S.best_k(_valued(spark, data_dir, k), k), k).select(*REPORT_COLUMNS, "position")
