"""Models whose coefficients are a table, and lookups in long vocabularies."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dunning.operators import categories
from dunning.operators.categories import coded_vocabulary, look_up
from dunning.operators.model import Member, NumericTerm, missing_features
from dunning.operators.preprocess import design_long
from dunning.operators.scoring import predict
from dunning.operators.table_model import TableModel, with_probability
from dunning.schema import CATEGORICAL_FEATURES, FEATURE_SCHEMA, NUMERIC_FEATURES
from dunning.sources.model_store import load_model, save_model


@pytest.fixture()
def model(spark):
    rows = [("provider", "a", 90, [1.0, 2.0]), ("provider", "b", 5, [0.5, None]), ("device", "web", 3, [None, -1.0])]
    table = spark.createDataFrame(rows, "feature string, value string, rows bigint, estimates array<double>")
    members = (
        Member(0, 0.1, (NumericTerm("retries", 2.0, 1.0, 0.5, 0.3),), -1.0, 0.2),
        Member(1, -0.4, (NumericTerm("retries", 0.0, 0.0, 1.0, -0.2),), -0.7, 0.0),
    )
    return TableModel(members, table, {"provider": (1.0, 2.0), "device": (0.0, -1.0)}, ("retries", "provider", "device"))


ROWS = [("a", "web", 3), ("b", None, None), (None, "web", 0), ("never seen", "never seen", 1)]


@pytest.mark.parametrize("bytes_at_once", [1 << 23, 0])
def test_probability_is_the_mean_over_members(spark, model, monkeypatch, bytes_at_once):
    monkeypatch.setattr(categories, "BROADCAST_BYTES", bytes_at_once)
    rows = spark.createDataFrame(ROWS, "provider string, device string, retries int")
    got = {(r.provider, r.device): r.p for r in with_probability(rows, model, "p").collect()}
    first, second = {"a": 1.0, "b": 0.5, None: 1.0}, {"a": 2.0, None: 2.0}
    for provider, device, retries in ROWS:
        z0 = 0.1 + 0.3 * ((2.0 if retries is None else retries) - 1.0) / 0.5 + first.get(provider, 0.0)
        z1 = -0.4 - 0.2 * (retries or 0) + second.get(provider, 0.0) + {"web": -1.0, None: -1.0}.get(device, 0.0)
        expected = (1 / (1 + np.exp(-z0 + 0.2)) + 1 / (1 + np.exp(-0.7 * z1))) / 2
        assert got[provider, device] == pytest.approx(expected, abs=1e-12)


def test_scoring_is_short_enough_to_be_compiled(spark, capsys):
    """The JVM interprets methods of more than 8,000 bytes, row by row."""
    table = spark.createDataFrame([(f, "a", 1, [1.0, 2.0, 3.0, 4.0]) for f in CATEGORICAL_FEATURES], "feature string, value string, rows bigint, estimates array<double>")
    members = tuple(Member(i, 0.1, tuple(NumericTerm(f, 2.0, 1.0, 0.5, 0.3) for f in NUMERIC_FEATURES), -1.0, 0.2) for i in range(4))
    rows = spark.createDataFrame([], FEATURE_SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with_probability(rows.repartition(2), TableModel(members, table, dict.fromkeys(CATEGORICAL_FEATURES, (1.0,) * 4))).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert 1000 < max(sizes) <= 8000


def test_saved_model_scores_the_same(spark, model, scratch):
    save_model(model, f"{scratch}/model")
    save_model(model, f"{scratch}/model")
    back = load_model(spark, f"{scratch}/model")
    assert (back.members, back.missing, back.features) == (model.members, model.missing, model.features)
    rows = spark.createDataFrame(ROWS, "provider string, device string, retries int")
    assert predict(rows, back).collect() == predict(rows, model).collect()
    assert missing_features(rows.drop("device"), back) == ["device"]
    with pytest.raises(ValueError, match="device"):
        predict(rows.drop("device"), back)


@pytest.mark.parametrize("bytes_at_once", [1 << 23, 0])
def test_every_row_finds_its_value(spark, monkeypatch, bytes_at_once):
    monkeypatch.setattr(categories, "BROADCAST_BYTES", bytes_at_once)
    # A third of the rows hold one value, some none, and the rest one each.
    values = [None if i % 7 == 0 else "hot" if i % 3 == 0 else f"v{i}" for i in range(6000)]
    rows = spark.createDataFrame(list(enumerate(values)), "id int, provider string").repartition(5)
    vocabulary = coded_vocabulary(rows, ["provider"])
    codes = {r.value: r.code for r in vocabulary.collect()}
    assert sorted(codes.values()) == list(range(len(set(values)) - 1)) and codes["hot"] == 0
    found = look_up(rows, vocabulary.where("value <> 'v1'"), ["provider"], "code", "c_")
    assert {r.id: r.c_provider for r in found.collect()} == {i: None if v == "v1" else codes.get(v) for i, v in enumerate(values)}
    assert found.count() == 6000 and found.columns == ["id", "provider", "c_provider"]


def test_design_takes_very_many_categories(spark):
    many = 150_000
    rows = spark.range(many).select(F.concat(F.lit("provider "), "id").alias("provider"), F.lit("web").alias("device"))
    train = spark.createDataFrame([], FEATURE_SCHEMA).unionByName(rows, allowMissingColumns=True)
    numbered = train.withColumn("split", F.lit("train")).withColumn("row_number", F.monotonically_increasing_id())
    got = design_long(numbered, train).agg(F.count("*"), F.countDistinct("position"), F.max("position"), F.sum("value")).first()
    assert tuple(got) == (2 * many, many + 1, many + 1, 2.0 * many)
