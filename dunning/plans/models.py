"""Storing and reloading the delivered scoring model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunning.operators.scan import scratch_path
from dunning.plans import inputs
from dunning.sources.model_store import load_member_table, save_member_table


def save_model_tables(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Write the model's member table and read it back; a second save over the
    same path replaces the first."""
    path = model_path or scratch_path(spark, "model_members")
    members = inputs.member_table(spark, data_dir)
    save_member_table(members, path)
    return load_member_table(spark, path)
