import pytest

from dunning.operators.model import model_from_members
from dunning.operators import scoring as S
from dunning.plans.uploads import export_upload, valued_upload
from dunning.schema import FEATURE_COLUMNS
from dunning.sources.model_store import load_member_table, save_member_table
from dunning.sources.uploads import read_features_csv, type_uploaded_features


def _upload(spark, rows):
    # Made-up upload lines, including a repeated header line and bad cells.
    return spark.createDataFrame([tuple(r.get(c) for c in FEATURE_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in FEATURE_COLUMNS))


ROWS = [
    {"order_id": "INV-1", "customer_id": "007", "amount": " 120.505 ", "country": "NA", "invoice_date": "2025-02-01",
     "payment_date": "", "retries": "2.0", "result_status": "Success", "chargeback_flag": "t", "label_recovered_30d": "1"},
    {"order_id": "INV-2", "amount": "NaN", "invoice_date": "01/02/2025", "payment_date": "unpaid", "retries": "x",
     "chargeback_flag": "", "label_recovered_30d": "0"},
    {c: c for c in FEATURE_COLUMNS},
]


def test_upload_typing_keeps_every_row(spark):
    typed = type_uploaded_features(_upload(spark, ROWS))
    assert typed.columns == FEATURE_COLUMNS
    rows = typed.collect()
    assert len(rows) == 3
    first = rows[0]
    assert (first.customer_id, first.country, float(first.amount), first.retries) == ("007", "NA", 120.51, 2)
    assert first.chargeback_flag is True and first.payment_date is None and first.label_recovered_30d == 1
    assert rows[1].amount is None and rows[1].invoice_date is None and rows[1].retries is None
    assert rows[2].order_id == "order_id" and rows[2].amount is None


def test_upload_scoring_run(spark, small_dir, scratch):
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    upload = type_uploaded_features(_upload(spark, ROWS))
    scored = export_upload(upload, model, f"{scratch}/csv", 50).orderBy("rank").collect()
    assert len(scored) == 3 and sum(r.priority_flag for r in scored) == 3
    kpis = S.outreach_kpis(valued_upload(upload, model, 50), 50).first()
    assert kpis.scored_rows == 3 and kpis.base_rate == pytest.approx(0.5)
    assert read_features_csv(spark, f"{scratch}/csv").count() == 3
    with pytest.raises(ValueError):
        valued_upload(upload, model, 55)


def test_cells_are_parsed_after_any_white_space(spark):
    # Made-up cells with tabs and spaces around them.
    row = type_uploaded_features(_upload(spark, [{"invoice_date": "2025-02-01\t", "retries": "\t3 ", "chargeback_flag": " true "}])).first()
    assert str(row.invoice_date) == "2025-02-01" and row.retries == 3 and row.chargeback_flag is None


def test_model_tables_round_trip(spark, small_dir, scratch):
    members = spark.read.parquet(f"{small_dir}/model_members.parquet")
    save_member_table(members, f"{scratch}/m")
    save_member_table(members, f"{scratch}/m")
    back = load_member_table(spark, f"{scratch}/m")
    assert sorted(back.collect()) == sorted(members.collect())
    assert len(model_from_members(back).members) == members.count()


def test_upload_without_labels_still_scores(spark, small_dir, scratch):
    model = model_from_members(spark.read.parquet(f"{small_dir}/model_members.parquet"))
    upload = type_uploaded_features(_upload(spark, ROWS).drop("label_recovered_30d"))
    scored = export_upload(upload, model, f"{scratch}/csv", 50)
    assert scored.count() == 3 and "label_recovered_30d" not in scored.columns
    kpis = S.outreach_kpis(valued_upload(upload, model, 50), 50).first()
    assert kpis.base_rate is None and kpis.lift is None and kpis.flagged_rows == 3
