"""The recovery model as parameters, and its prediction as one Column expression.

A model is a few calibrated members. Each member has, per numeric feature, a
fill value for NULLs, a centre and a scale and a coefficient; per categorical
feature, a fill value and a coefficient per known category (unknown values
contribute nothing); an intercept; and Platt parameters a, b. The model's
probability is the mean over members of 1 / (1 + exp(a * z + b)), where z is
the member's margin.

Parameters live on the driver (they are tiny) and prediction compiles to a
single expression, so scoring is a narrow projection with no shuffle and no
Python in the hot path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunning.schema import MODEL_FEATURES, SUCCESS_STATUS

@dataclass(frozen=True)
class NumericTerm:
    feature: str
    fill: float | None
    mean: float
    scale: float
    coefficient: float


@dataclass(frozen=True)
class CategoricalTerm:
    feature: str
    fill: str | None
    coefficients: dict[str, float]


@dataclass(frozen=True)
class Member:
    """One calibrated member; its terms are added to the intercept in order."""

    member_id: int
    intercept: float
    terms: tuple[NumericTerm | CategoricalTerm, ...]
    platt_a: float
    platt_b: float


@dataclass(frozen=True)
class RecoveryModel:
    members: tuple[Member, ...]
    features: tuple[str, ...] = field(default=tuple(MODEL_FEATURES))


def model_from_members(members: DataFrame) -> RecoveryModel:
    """Read the compact three-member model table (one row per member).

    Its margin is intercept + w_success * [result_status = 'success'] +
    w_retries * retries + w_prior_rate * customer_prior_success_rate +
    w_amount * amount, each numeric input replaced by its fill when NULL.
    """
    rows = members.orderBy("member_id").collect()
    out = []
    for r in rows:
        terms = (
            CategoricalTerm("result_status", None, {SUCCESS_STATUS: r["w_success"]}),
            NumericTerm("retries", r["fill_retries"], 0.0, 1.0, r["w_retries"]),
            NumericTerm("customer_prior_success_rate", r["fill_prior_rate"], 0.0, 1.0, r["w_prior_rate"]),
            NumericTerm("amount", r["fill_amount"], 0.0, 1.0, r["w_amount"]),
        )
        out.append(Member(int(r["member_id"]), r["intercept"], terms, r["platt_a"], r["platt_b"]))
    return RecoveryModel(tuple(out))


def _lookup(term: CategoricalTerm) -> Column:
    x = F.col(term.feature)
    if term.fill is not None:
        x = F.coalesce(x, F.lit(term.fill))
    items = sorted(term.coefficients.items())
    if not items:
        return F.lit(0.0)
    if len(items) <= 8:
        expr = None
        for value, coef in items:
            cond = x == F.lit(value)
            expr = F.when(cond, F.lit(float(coef))) if expr is None else expr.when(cond, F.lit(float(coef)))
        return expr.otherwise(F.lit(0.0))
    table = F.create_map(*[v for value, coef in items for v in (F.lit(value), F.lit(float(coef)))])
    return F.coalesce(F.try_element_at(table, x), F.lit(0.0))


def margin(member: Member) -> Column:
    """The member's linear margin z as a Column."""
    z = F.lit(float(member.intercept))
    for t in member.terms:
        if isinstance(t, CategoricalTerm):
            z = z + _lookup(t)
            continue
        x = F.col(t.feature).cast("double")
        if t.fill is not None:
            x = F.coalesce(x, F.lit(float(t.fill)))
        standardized = x if (t.mean == 0.0 and t.scale == 1.0) else (x - F.lit(float(t.mean))) / F.lit(float(t.scale))
        z = z + F.lit(float(t.coefficient)) * standardized
    return z


def calibrated(member: Member, z: Column) -> Column:
    """Platt-calibrated probability 1 / (1 + exp(a * z + b))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(float(member.platt_a)) * z + F.lit(float(member.platt_b))))


def probability(model: RecoveryModel) -> Column:
    """The model's calibrated probability: the mean over its members."""
    parts = [calibrated(m, margin(m)) for m in model.members]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total / F.lit(float(len(parts)))


def missing_features(df: DataFrame, model: RecoveryModel) -> list[str]:
    """Model features the frame lacks, in the model's order (names match exactly)."""
    present = set(df.columns)
    return [f for f in model.features if f not in present]


def require_features(df: DataFrame, model: RecoveryModel) -> None:
    """Stop with one error naming every missing model feature."""
    missing = missing_features(df, model)
    if missing:
        raise ValueError(f"the model needs features that the input lacks: {', '.join(missing)}")


def select_features(df: DataFrame, model: RecoveryModel) -> DataFrame:
    """The model's feature columns in training order; extra columns are
    dropped, and a missing one stops with an error naming all that are missing."""
    require_features(df, model)
    return df.select(*model.features)


def feature_check(df: DataFrame, model: RecoveryModel) -> list[tuple[str, int, bool]]:
    """(feature, position, present) for every model feature in training order."""
    present = set(df.columns)
    return [(f, i + 1, f in present) for i, f in enumerate(model.features)]


def member_outputs(model: RecoveryModel) -> Column:
    """An array with one struct per member: member_id, margin, raw and calibrated probability."""
    structs = []
    for m in model.members:
        z = margin(m)
        structs.append(
            F.struct(
                F.lit(m.member_id).cast("bigint").alias("member_id"),
                z.alias("margin"),
                (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p_uncalibrated"),
                calibrated(m, z).alias("p_calibrated"),
            )
        )
    return F.array(*structs)
