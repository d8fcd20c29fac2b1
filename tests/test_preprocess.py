from bisect import bisect_right
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunning.operators import preprocess as P
from dunning.schema import FEATURE_SCHEMA


def test_median_and_standardisation_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "amount double")
    medians = P.numeric_medians(df, ["amount"])
    assert medians == {"amount": 2.5}
    mean, scale = P.standardize_stats(df, medians)["amount"]
    assert mean == pytest.approx(3.7) and scale == pytest.approx(3.218695, abs=1e-6)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([(v,) for v in "babac"], "provider string")
    assert P.categorical_modes(df, ["provider"]) == {"provider": "a"}
    empty = spark.createDataFrame([(None,)], "provider string")
    assert P.categorical_modes(empty, ["provider"]) == {"provider": None}


def test_balanced_weights_example(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "label_recovered_30d int")
    weights = P.class_weights(df)
    assert [(lab, n) for lab, n, _ in weights] == [(0, 3), (1, 1)]
    assert [w for *_, w in weights] == pytest.approx([2 / 3, 2.0])


def test_stratified_folds_example(spark):
    rows = [(f"o{i}", y) for i, y in enumerate([0, 0, 0, 0, 1, 1, 1, 1])]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEATURE_SCHEMA.fields)
    full = spark.createDataFrame([], schema)
    df = spark.createDataFrame(rows, "order_id string, label_recovered_30d int")
    df = full.unionByName(df, allowMissingColumns=True)
    folds = P.stratified_folds(df, 3).orderBy("row_number").collect()
    assert [r.fold for r in folds] == [0, 0, 1, 2, 0, 1, 1, 2]
    with pytest.raises(ValueError):
        P.stratified_folds(df.where(F.col("label_recovered_30d") == 0).unionByName(df.limit(0)).union(
            df.where(F.col("order_id") == "o4")), 3)


@pytest.mark.parametrize(("k", "ranges"), [(3, 16), (4, 2)])
def test_folds_without_a_sort_are_the_same(spark, k, ranges):
    # A third of the rows share one order id, some have none, and some are repeated.
    rows = [("o500" if i % 3 == 0 else None if i % 11 == 0 else f"o{i * 7919 % 1000}", i % 50, int(i % 4 == 0)) for i in range(1000)]
    df = spark.createDataFrame(rows + rows[:40], "order_id string, retries int, label_recovered_30d int")
    df = spark.createDataFrame([], FEATURE_SCHEMA).unionByName(df, allowMissingColumns=True).repartition(5)
    both = P.stratified_folds(df, k), P.calibration_folds(df, k, ranges=ranges)
    folded = [f.groupBy("order_id", "retries", "label_recovered_30d", "fold").count().collect() for f in both]
    assert len(folded[0]) > 100 and set(folded[0]) == set(folded[1])
    with pytest.raises(ValueError):
        P.calibration_folds(df.limit(0))


@pytest.mark.parametrize("n", [0, 1, 2, 7, 8, 63])
def test_ranges_of_order_ids_are_found_by_binary_search(spark, n):
    pivots = sorted(f"{'Zaé\U0001f600'[i % 4]}{i // 2}" for i in range(n))
    ids = ["", "Z", "a3", "zz", "\U0001f600", "\U0001f601", *pivots]
    rows = spark.createDataFrame([(x,) for x in ids], "order_id string")
    found = rows.select("order_id", P._at_or_below(pivots, F.col("order_id")).alias("place")).collect()
    assert {r.order_id: r.place for r in found} == {x: bisect_right(pivots, x) for x in ids}


def test_feature_roles_from_types():
    roles = {c: (r, p) for c, r, p in P.feature_roles(FEATURE_SCHEMA)}
    assert roles["amount"] == ("numeric", 1)
    assert roles["customer_prior_success_rate"] == ("numeric", 7)
    assert roles["provider"] == ("categorical", 8)
    assert roles["result_status"] == ("categorical", 15)
    assert roles["chargeback_flag"] == ("excluded", None)
    assert roles["label_recovered_30d"] == ("label", None)


def test_unseen_category_gives_no_indicator(spark):
    empty = spark.createDataFrame([], FEATURE_SCHEMA)
    frame = lambda rows, extra="": empty.unionByName(
        spark.createDataFrame(rows, f"provider string, amount decimal(14,2){extra}"), allowMissingColumns=True
    )
    train = frame([("a", Decimal(1)), ("b", Decimal(2))])
    rows = frame([("z", Decimal(1), "test", 1), (None, Decimal(2), "test", 2)], ", split string, row_number bigint")
    design = P.design_long(rows, train).collect()
    assert sorted(design) == [("test", 1, 1, -1.0), ("test", 2, 1, 1.0), ("test", 2, 2, 1.0)]
