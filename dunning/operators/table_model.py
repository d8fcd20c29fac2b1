"""A trained recovery model whose category coefficients stay a table.

What does not grow with the data (intercepts, numeric terms, calibration) is
held as values; the coefficient of each category value is a row, from the fit
over saving and loading to scoring, where rows look theirs up.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.operators.categories import look_up
from dunning.operators.model import Member, NumericTerm, calibrated, margin
from dunning.schema import MODEL_FEATURES


@dataclass(frozen=True)
class TableModel:
    """``members`` hold the numeric terms only. ``coefficients`` has ``feature``,
    ``value``, ``rows`` (in training) and ``estimates``, one for each member, NULL
    where the member never saw the value. ``missing`` has, for each categorical
    feature, what a NULL adds to each member's margin."""

    members: tuple[Member, ...]
    coefficients: DataFrame
    missing: dict[str, tuple[float, ...]]
    features: tuple[str, ...] = tuple(MODEL_FEATURES)

    def calibrated_by(self, platt: dict[int, tuple[float, float]]) -> TableModel:
        """The same model with Platt parameters (a, b) for each member."""
        members = [replace(m, platt_a=platt[m.member_id][0], platt_b=platt[m.member_id][1]) for m in self.members]
        return replace(self, members=tuple(members))


def _margin(model: TableModel, i: int) -> Column:
    z = margin(model.members[i])
    for feature in model.missing:
        z = z + F.col(f"_estimates_{feature}")[f"m{i}"]
    return z


def _by_member(estimates: list[Column]) -> Column:
    return F.struct(*[e.alias(f"m{i}") for i, e in enumerate(estimates)])


def with_probability(rows: DataFrame, model: TableModel, name: str = "p_recover_30d") -> DataFrame:
    """Add the model's probability, the mean over its members. Category values
    that the model does not know add nothing.

    NULLs are dealt with once for each feature, not for each member. That keeps the
    method that Spark generates short: the JVM does not compile those of more than
    8,000 bytes, and interprets them for every row.
    """
    members = range(len(model.members))
    table = model.coefficients.withColumn("estimates", _by_member([F.coalesce(F.get("estimates", F.lit(i)), F.lit(0.0)) for i in members]))
    found = look_up(rows, table, list(model.missing), "estimates", "_estimates_")
    nothing = _by_member([F.lit(0.0) for _ in members])
    for feature, missing in model.missing.items():
        without = F.when(F.col(feature).isNull(), _by_member([F.lit(float(m)) for m in missing])).otherwise(nothing)
        found = found.withColumn(f"_estimates_{feature}", F.coalesce(f"_estimates_{feature}", without))
    parts = [calibrated(m, _margin(model, i)) for i, m in enumerate(model.members)]
    return found.select(*[c for c in rows.columns if c != name], (sum(parts[1:], parts[0]) / F.lit(float(len(parts)))).alias(name))


def numeric_terms(model: TableModel) -> list[tuple[int, str, str | None, float]]:
    """(member_id, term, value, estimate) of all that is not in the table of coefficients."""
    rows = []
    for m in model.members:
        rows += [(m.member_id, t.feature, None, t.coefficient) for t in m.terms if isinstance(t, NumericTerm)]
        rows += [(m.member_id, name, None, getattr(m, name)) for name in ("intercept", "platt_a", "platt_b")]
    return rows


def model_terms(model: TableModel) -> DataFrame:
    """One row for each design position of each member (term = feature, value =
    category value or NULL), and rows for intercept, platt_a and platt_b."""
    schema = "member_id int, term string, value string, estimate double"
    ids = F.array(*[F.lit(m.member_id).cast("int") for m in model.members])
    known = model.coefficients.select("feature", "value", F.posexplode("estimates").alias("i", "estimate")).where("estimate is not null")
    categories = known.select(F.get(ids, F.col("i")).alias("member_id"), F.col("feature").alias("term"), "value", "estimate")
    return model.coefficients.sparkSession.createDataFrame(numeric_terms(model), schema).unionByName(categories)
