import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dunning.operators.scan import global_rank, running_totals, stable


def test_global_rank_is_dense_and_ordered(spark):
    values = [(i, random.Random(i).randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(values, "id int, v int").repartition(9)
    ranked = global_rank(df, [F.col("v").desc(), F.col("id").asc()]).collect()
    expected = sorted(values, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r.id) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(expected)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_segmented_running_totals_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "s string, k int, m int").repartition(parts)
    out = running_totals(df, [F.col("k").asc()], {"before": F.col("m"), "n": F.lit(1)}, segment=["s"]).collect()
    # Rows equal in (s, k) may come in any order, so compare per group the
    # multiset of counts and the sums at group boundaries.
    got = sorted((r.s, r.k, r.n) for r in out)
    expected = []
    for s in "abc":
        seg = sorted(k for (ss, k, _) in rows if ss == s)
        expected += [(s, k, i) for i, k in enumerate(seg)]
    assert got == sorted(expected)
    for r in out:
        earlier = sum(m for (ss, k, m) in rows if ss == r.s and k < r.k)
        same = sum(m for (ss, k, m) in rows if ss == r.s and k == r.k)
        assert earlier <= r.before <= earlier + same


def test_inclusive_totals_without_segment(spark):
    df = spark.createDataFrame([(i, 1) for i in range(100)], "k int, one int").repartition(5)
    out = running_totals(df, [F.col("k").asc()], {"cum": F.col("one")}, inclusive=True).collect()
    assert sorted((r.k, r.cum) for r in out) == [(i, i + 1) for i in range(100)]


def test_totals_carry_over_many_partitions(spark):
    """One segment fills several partitions, and its neighbours lie at their edges."""
    rows = [("a", i) for i in range(3)] + [("hot", i) for i in range(5000)] + [("z", i) for i in range(2)]
    df = spark.createDataFrame(rows, "s string, k int").repartition(6)
    order = [F.col("k").asc()]
    got = running_totals(df, order, {"n": F.lit(1), "sum": F.when(F.col("k") % 2 == 0, F.col("k"))}, segment=["s"], inclusive=True).collect()
    assert sorted((r.s, r.k, r.n, r["sum"]) for r in got) == [(s, k, k + 1, k // 2 * (k // 2 + 1)) for s, k in rows]
    assert running_totals(df.limit(0), order, {"n": F.lit(1)}).count() == 0


def test_whole_rows_are_shuffled_once(spark):
    df = spark.range(1000).withColumn("s", F.col("id") % 3)
    plan = running_totals(df, [F.col("id").asc()], {"n": F.lit(1)}, segment=["s"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Window" not in plan


def test_sorted_rows_carry_no_sums(spark, monkeypatch):
    """What a row is sorted by and adds up is worked out in place, not shuffled with it."""
    from dunning.operators import scan

    written = []
    monkeypatch.setattr(scan, "stable", lambda df, name="scan": written.append(df) or stable(df, name))
    df = spark.createDataFrame([("a", 2), (None, 1), ("a", 1)], "s string, k int")
    segment = [F.col("s").isNull(), F.coalesce("s", F.lit(""))]
    got = running_totals(df, [F.col("k").asc()], {"n": F.lit(1)}, segment=segment).collect()
    assert {tuple(r) for r in got} == {("a", 1, 0), ("a", 2, 1), (None, 1, 0)}
    above, below = written[0]._jdf.queryExecution().optimizedPlan().toString().split("Sort [")
    assert "xxhash64" in above and "_m_n" in above
    assert "xxhash64" not in below and "_m_n" not in below
