import duckdb
import pytest

from dunning.operators.model import model_from_members, probability
from dunning.operators import scoring as S


def test_rank_and_flag_ties_by_key(spark):
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate([1.0, 2.0, 2.0, 1.0, 2.0])], "order_id string, ev_recovered double")
    flagged = S.flag_top_k(S.rank_by_value(df), 2).orderBy("rank").collect()
    assert [r.order_id for r in flagged] == ["k1", "k2", "k4", "k0", "k3"]
    assert [r.order_id for r in flagged if r.priority_flag == 1] == ["k1", "k2"]


def test_flag_uses_unrounded_value(spark):
    df = spark.createDataFrame([("a", 1.001), ("b", 1.004)], "order_id string, ev_recovered double")
    flagged = {r.order_id: r.priority_flag for r in S.flag_top_k(S.rank_by_value(df), 1).collect()}
    assert flagged == {"a": 0, "b": 1}


def test_rows_to_score_branches(spark):
    some = spark.createDataFrame([("a", None), ("b", "2025-01-01")], "id string, payment_date string")
    assert [r.id for r in S.rows_to_score(some).collect()] == ["a"]
    paid = spark.createDataFrame([("a", "2025-01-01"), ("b", "2025-01-01")], "id string, payment_date string")
    assert S.rows_to_score(paid).count() == 2
    assert S.rows_to_score(spark.createDataFrame([("a",)], "id string")).count() == 1
    assert S.rows_to_score(some, scope="all").count() == 2


def test_missing_features_are_all_named(spark, small_dir):
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    df = spark.createDataFrame([("x",)], "order_id string")
    with pytest.raises(ValueError) as err:
        S.predict(df, model)
    for f in ("amount", "result_status", "retries"):
        assert f in str(err.value)


def test_probability_matches_sql(spark, small_dir):
    members = spark.read.parquet(f"{small_dir}/model_members.parquet")
    model = model_from_members(members)
    rows = [("success", 1, 0.5, 100.0), ("SUCCESS", None, None, None), ("failed", 3, 0.0, 1e7), (None, 0, 1.0, -50.0)]
    df = spark.createDataFrame(rows, "result_status string, retries int, customer_prior_success_rate double, amount double")
    got = [r.p for r in df.select(probability(model).alias("p")).collect()]
    con = duckdb.connect()
    con.register("m", members.toPandas())
    def lit(v):
        return "null" if v is None else (repr(v) if isinstance(v, str) else str(v))

    for (status, retries, rate, amount), p in zip(rows, got):
        sql = (
            "select avg(1 / (1 + exp(platt_a * z + platt_b))) from (select platt_a, platt_b, intercept"
            f" + w_success * (case when {lit(status)} = 'success' then 1 else 0 end)"
            f" + w_retries * coalesce({lit(retries)}, fill_retries)"
            f" + w_prior_rate * coalesce({lit(rate)}, fill_prior_rate)"
            f" + w_amount * coalesce({lit(amount)}, fill_amount) as z from m)"
        )
        assert p == pytest.approx(con.sql(sql).fetchall()[0][0], rel=1e-12)
        assert 0.0 <= p <= 1.0


def test_kpis_lift_undefined_at_zero_base(spark):
    scored = spark.createDataFrame(
        [("a", 0.5, 10.0, 5.0, 0), ("b", 0.25, 4.0, 1.0, 0)],
        "order_id string, p_recover_30d double, amount double, ev_recovered double, label_recovered_30d int",
    )
    row = S.outreach_kpis(scored, 1).first()
    assert (row.scored_rows, row.flagged_rows, row.flagged_amount, row.flagged_ev) == (2, 1, 10.0, 5.0)
    assert row.base_rate == 0.0 and row.lift is None
    assert row.mean_probability == pytest.approx(0.375)


def test_capacity_curve_laws(spark):
    rows = [(f"o{i}", float(i % 7), 0.5, float(i % 7) * 0.5) for i in range(120)]
    df = spark.createDataFrame(rows, "order_id string, amount double, p_recover_30d double, ev_recovered double")
    curve = S.capacity_curve(df, (50, 100, 150)).orderBy("k").collect()
    assert [r.flagged_rows for r in curve] == [50, 100, 120]
    evs = sorted((r[3] for r in rows), reverse=True)
    assert curve[0].flagged_ev == pytest.approx(sum(evs[:50]))
    assert curve[2].flagged_ev == pytest.approx(sum(evs))
