import datetime as dt
import os
import re

from pyspark.sql import functions as F

from dunning.operators.model import model_from_members
from dunning.operators.scoring import score_and_flag
from dunning.plans import inputs
from dunning.sources.exports import write_ordered_csv, write_priority_csv
from dunning.sources.uploads import read_features_csv
from dunning.schema import REPORT_COLUMNS


def test_priority_csv_is_named_and_ordered(spark, small_dir, scratch):
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    scored = score_and_flag(inputs.features(spark, small_dir), model, 500)
    path = write_priority_csv(scored, f"{scratch}/out/new", dt.datetime(2025, 10, 1, 9, 5))
    assert os.path.basename(path) == "scored_invoices_20251001_0905"
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(path, p)) as fh:
            rows = fh.read().splitlines()
        assert rows[0].split(",") == REPORT_COLUMNS
        lines += rows[1:]
    assert len(lines) == scored.count()
    flags = [int(line.rsplit(",", 1)[1]) for line in lines]
    assert flags == sorted(flags, reverse=True) and sum(flags) == 500
    back = spark.read.option("header", True).csv(path)
    top = back.where(F.col("priority_flag") == "1").select(F.col("ev_recovered").cast("double").alias("ev")).collect()
    assert min(r.ev for r in top) >= scored.where("priority_flag = 0").agg(F.max("ev_recovered")).first()[0]


def test_part_files_hold_the_ranks_in_order_and_text_unchanged(spark, scratch):
    # Made-up texts that a CSV file must quote.
    texts = [" padded ", 'say "hi", ok', "two\nlines", "a,b", "NA"]
    rows = [(texts[i % 5], i) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "reason_code string, rank int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = write_ordered_csv(df, f"{scratch}/ordered", "rank", ["reason_code", "rank"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    assert len(parts) >= 4
    ranks = [int(r["rank"]) for p in parts for r in read_features_csv(spark, f"{path}/{p}").collect()]
    assert ranks == list(range(1, 2001))
    assert sorted((r.reason_code, int(r["rank"])) for r in read_features_csv(spark, path).collect()) == sorted(rows)


def test_unpaid_scores_are_published_after_each_batch(spark, small_dir, scratch):
    from dunning.streaming.jobs import maintain_scores, transaction_stream

    raw = spark.read.parquet(f"{small_dir}/raw_transactions.parquet")
    early = F.col("invoice_date") < F.lit(dt.date(2024, 1, 1))
    raw.where(early).coalesce(1).write.parquet(f"{scratch}/a")
    raw.where(~early | F.col("invoice_date").isNull()).coalesce(1).write.parquet(f"{scratch}/b")
    watched = f"{scratch}/watched"
    os.makedirs(watched)
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    published = []
    for name in ("a", "b"):
        for f in os.listdir(f"{scratch}/{name}"):
            if f.endswith(".parquet"):
                os.link(f"{scratch}/{name}/{f}", f"{watched}/{name}-{f}")
        published += maintain_scores(transaction_stream(spark, watched), f"{scratch}/scores", model, 500)
    assert len(published) == 2 and re.search(r"batch=1$", published[-1])
    for path in published:
        flags = spark.read.parquet(path).agg(F.sum("priority_flag"), F.count(F.lit(1))).first()
        assert flags[0] == min(500, flags[1])
    final = spark.read.parquet(published[-1]).count()
    assert final == inputs.features(spark, small_dir).where("payment_date IS NULL").count()


def test_retrain_and_score_flags_exactly_k(spark, small_dir):
    from dunning.plans.training import retrain_and_score

    out = retrain_and_score(spark, small_dir)
    unpaid = inputs.features(spark, small_dir).where("payment_date IS NULL").count()
    row = out.agg(F.count(F.lit(1)).alias("n"), F.sum("priority_flag").alias("flagged")).first()
    assert row.n == unpaid and row.flagged == min(500, unpaid)
    assert sorted(r.export_position for r in out.select("export_position").collect()) == list(range(1, unpaid + 1))
