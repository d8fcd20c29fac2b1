import datetime as dt

import pytest

from dunning.functions.features import days_since_last_event
from dunning.operators.preprocess import categorical_modes, vocabulary_positions
from dunning.plans import inputs
from dunning.schema import CATEGORICAL_FEATURES


def test_rows_added_to_the_log_appear_in_the_next_table(spark, small_dir, scratch):
    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    path = f"{scratch}/raw_transactions.parquet"
    raw.limit(100).write.parquet(path)
    assert inputs.features(spark, scratch).count() == 100
    raw.limit(50).write.mode("append").parquet(path)
    assert inputs.features(spark, scratch).count() == 150


def test_event_age_is_the_same_in_every_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 9, 30),)], "at timestamp_ntz")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(days_since_last_event("at", "at", dt.datetime(2025, 10, 1))).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_many_categories_pass(spark):
    rows = spark.range(150_000).selectExpr(*[f"concat('v', id) AS {c}" if c == "provider" else f"'x' AS {c}" for c in CATEGORICAL_FEATURES])
    assert categorical_modes(rows)["provider"] == "v0"
    assert vocabulary_positions(rows, ["amount"]).count() == 150_000 + len(CATEGORICAL_FEATURES)
