"""Storing scoring models as Parquet tables.

Two layouts are kept:

* the compact member table (one row per member, as delivered with the
  data), written and read back value for value;
* the tables of a trained model: the coefficient of each category value, which
  is never collected; the members' intercepts, numeric terms (fill, centre, scale,
  coefficient) and Platt parameters; and the ordered list of features the model
  needs, with what a missing category adds.

Saving overwrites: a second save replaces the first, it never appends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dunning.operators.model import Member, NumericTerm
from dunning.operators.table_model import TableModel
from dunning.schema import MODEL_MEMBER_SCHEMA

MEMBER_SCHEMA = "member_id int, kind string, feature string, estimate double, fill double, mean double, scale double"
FEATURE_SCHEMA = "position int, feature string, missing array<double>"


def save_member_table(members: DataFrame, path: str) -> None:
    """Write the compact member table, replacing any earlier save."""
    members.select(*MODEL_MEMBER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def load_member_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_model(model: TableModel, path: str) -> None:
    """Write a trained model under ``path``: its coefficients as they are, its members and its ordered features."""
    spark = model.coefficients.sparkSession
    members = []
    for m in model.members:
        members += [(m.member_id, "numeric", t.feature, t.coefficient, t.fill, t.mean, t.scale) for t in m.terms]
        members += [(m.member_id, name, None, getattr(m, name), None, None, None) for name in ("intercept", "platt_a", "platt_b")]
    features = [(i, f, list(model.missing[f]) if f in model.missing else None) for i, f in enumerate(model.features, 1)]
    model.coefficients.write.mode("overwrite").parquet(os.path.join(path, "coefficients"))
    spark.createDataFrame(members, MEMBER_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "members"))
    spark.createDataFrame(features, FEATURE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "features"))


def load_model(spark: SparkSession, path: str) -> TableModel:
    """Read a model written by :func:`save_model`; its coefficients stay a table."""
    found: dict[int, dict] = {}
    for r in spark.read.schema(MEMBER_SCHEMA).parquet(os.path.join(path, "members")).collect():
        member = found.setdefault(r["member_id"], {"terms": []})
        if r["kind"] == "numeric":
            member["terms"].append(NumericTerm(r["feature"], r["fill"], r["mean"], r["scale"], r["estimate"]))
        else:
            member[r["kind"]] = r["estimate"]
    members = [Member(i, m["intercept"], tuple(m["terms"]), m["platt_a"], m["platt_b"]) for i, m in sorted(found.items())]
    features = spark.read.schema(FEATURE_SCHEMA).parquet(os.path.join(path, "features")).orderBy("position").collect()
    missing = {r["feature"]: tuple(r["missing"]) for r in features if r["missing"] is not None}
    coefficients = spark.read.parquet(os.path.join(path, "coefficients"))
    return TableModel(tuple(members), coefficients, missing, tuple(r["feature"] for r in features))
