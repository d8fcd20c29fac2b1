import datetime as dt

from pyspark.sql import functions as F

from dunning.functions import (
    amount_bucket,
    coerce_amount,
    days_since_invoice,
    days_since_last_event,
    parse_amount,
    parse_binary_label,
    parse_flag,
    parse_iso_date,
    parse_whole,
    recovered_within,
    recovery_label,
    round_half_even,
)

D = dt.date
TS = dt.datetime


def test_recovery_label_boundaries(spark):
    rows = [(D(2025, 1, 1), D(2025, 1, 31)), (D(2025, 1, 1), D(2025, 2, 1)), (D(2025, 1, 1), D(2024, 12, 30)),
            (D(2025, 1, 1), None), (None, D(2025, 1, 31))]
    df = spark.createDataFrame(rows, "inv date, pay date")
    got = df.select(recovery_label("inv", "pay").alias("y"), recovered_within("inv", "pay").alias("b")).collect()
    assert [r.y for r in got] == [1, 0, 1, 0, 0]
    assert [r.b for r in got] == [True, False, True, False, False]


def test_amount_bucket_edges_and_null(spark):
    vals = ["-1", "24.99", "25", "99.99", "100", "499.99", "500", None]
    df = spark.createDataFrame([(v,) for v in vals], "a string").select(F.col("a").cast("decimal(14,2)").alias("a"))
    got = [r[0] for r in df.select(amount_bucket("a")).collect()]
    assert got == ["low", "low", "mid", "mid", "high", "high", "very_high", "very_high"]


def test_days_since_invoice(spark):
    rows = [(D(2025, 1, 1), TS(2025, 1, 2, 23, 59)), (D(2025, 1, 1), TS(2024, 12, 29)), (D(2025, 1, 1), None),
            (None, TS(2025, 1, 3))]
    df = spark.createDataFrame(rows, "inv date, auth timestamp_ntz")
    assert [r[0] for r in df.select(days_since_invoice("auth", "inv")).collect()] == [1, 0, 0, 0]


def test_days_since_last_event(spark):
    as_of = TS(2025, 1, 2, 1, 0)
    rows = [(TS(2025, 1, 1, 23, 0), None), (None, TS(2025, 1, 3, 13, 0)), (None, None)]
    df = spark.createDataFrame(rows, "cap timestamp_ntz, auth timestamp_ntz")
    assert [r[0] for r in df.select(days_since_last_event("cap", "auth", as_of)).collect()] == [0, -1, 999]


def test_coerce_amount_from_text(spark):
    df = spark.createDataFrame([("12.5",), ("x",), ("NaN",), (None,)], "a string")
    assert [r[0] for r in df.select(coerce_amount("a", from_text=True)).collect()] == [12.5, 0.0, 0.0, 0.0]


def test_round_half_even_on_doubles(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.57, 1.01]


def test_text_cell_parsers(spark):
    # Made-up upload cells, deliberately malformed.
    cells = [" 2.0 ", "2.5", "x", "", None, "NaN"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    assert [r[0] for r in df.select(parse_whole("c")).collect()] == [2, None, None, None, None, None]
    amounts = spark.createDataFrame([(" 10.005 ",), ("NaN",), ("-3",), ("inf",)], "c string")
    got = [r[0] for r in amounts.select(parse_amount("c")).collect()]
    assert [None if g is None else float(g) for g in got] == [10.01, None, -3.0, None]
    dates = spark.createDataFrame([("2024-02-29",), ("2024-02-30",), ("01/02/2024",), ("n/a",), (" 2024-03-01",)], "c string")
    assert [r[0] for r in dates.select(parse_iso_date("c")).collect()] == [D(2024, 2, 29), None, None, None, D(2024, 3, 1)]
    flags = spark.createDataFrame([("True",), ("t",), ("false",), ("F",), ("",), ("yes",)], "c string")
    assert [r[0] for r in flags.select(parse_flag("c")).collect()] == [True, True, False, False, None, None]
    labels = spark.createDataFrame([("0",), ("1",), ("1.0",), ("2",), ("",)], "c string")
    assert [r[0] for r in labels.select(parse_binary_label("c")).collect()] == [0, 1, 1, None, None]


def test_day_counts_ignore_the_session_time_zone(spark):
    from dunning.functions.features import whole_days_between

    # 2025-03-30 02:30 does not exist in Europe/Berlin (clocks jump at 02:00).
    rows = [(TS(2025, 3, 29, 2, 30), TS(2025, 3, 30, 2, 30)), (TS(2025, 3, 30, 2, 30), TS(2025, 3, 29, 2, 30, 0, 1)),
            (TS(2025, 1, 1, 0, 0, 0, 500000), TS(2025, 1, 2, 0, 0, 0, 200000))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [1, 0, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_numbers_keep_their_value(spark):
    from dunning.functions.parsing import parse_number

    exact = [1 / 300, 1e-20, 1e25, -0.1, 5.0, 123456789.123456789, 2.2250738585072014e-308]
    texts = [repr(x) for x in exact] + [" 7. ", ".5", "+2", "NaN", "inf", "Infinity", "1e999", "1d", "0x10", "1,5", "", "e5", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.v for r in df.select("i", parse_number("t").alias("v")).orderBy("i").collect()]
    assert got == [*exact, 7.0, 0.5, 2.0] + [None] * 10


def test_exported_numbers_come_back_exactly(spark, scratch):
    from dunning.schema import FEATURE_SCHEMA
    from dunning.sources.exports import write_features_csv
    from dunning.sources.uploads import read_features_csv

    numbers = [1 / 300, 1e-20, 1e25]
    rows = spark.createDataFrame([(str(x), x) for x in numbers], "order_id string, customer_prior_success_rate double")
    rows = spark.createDataFrame([], FEATURE_SCHEMA).unionByName(rows, allowMissingColumns=True)
    back = read_features_csv(spark, write_features_csv(rows, f"{scratch}/features"))
    assert {r.order_id: r.customer_prior_success_rate for r in back.collect()} == {str(x): x for x in numbers}
