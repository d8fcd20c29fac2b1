"""Keeping the feature table current as new loads of the payment log arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dunning.operators.history import staging
from dunning.operators.store import merge_load, stored_features
from dunning.schema import EXTRACTED_AT
from dunning.sources.transactions import conform_transactions


def merge_new_load(
    spark: SparkSession, store: str, raw_load: DataFrame, load_id: str, as_of: dt.datetime = EXTRACTED_AT
) -> DataFrame:
    """Conform and stage one load of the payment log, merge it into the
    feature store at ``store`` and return the store's feature table.

    Loading the same ``load_id`` again, or rerunning after a stop part-way,
    leaves the same table (see ``dunning.operators.store``).
    """
    merge_load(spark, store, staging(conform_transactions(raw_load), view_name=None), load_id, as_of)
    return stored_features(spark, store)
