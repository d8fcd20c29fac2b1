"""Fitted quantities against an independent pandas/NumPy computation."""

import numpy as np
import pandas as pd
import pytest

from dunning.plans import training
from dunning.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def _frame(spark, folder):
    from dunning.plans import inputs

    return inputs.features(spark, folder)


def _numpy_design(train: pd.DataFrame):
    cols, names = [], []
    for f in NUMERIC_FEATURES:
        x = train[f].astype(float)
        if x.notna().sum() == 0:
            continue
        x = x.fillna(float(np.median(x.dropna())))
        sd = x.std(ddof=0)
        cols.append(((x - x.mean()) / (sd if sd else 1.0)).to_numpy())
        names.append((f, None))
    for f in CATEGORICAL_FEATURES:
        x = train[f]
        if x.notna().sum() == 0:
            continue
        counts = x.value_counts()
        top = counts[counts == counts.max()].index
        mode = sorted(top, key=lambda s: s.encode())[0]
        x = x.fillna(mode)
        for v in sorted(x.unique(), key=lambda s: s.encode()):
            cols.append((x == v).astype(float).to_numpy())
            names.append((f, v))
    return np.column_stack(cols), names


def _newton(x, t, w, l2):
    xa = np.c_[x, np.ones(len(x))]
    pen = np.full(xa.shape[1], l2)
    pen[-1] = 0
    b = np.zeros(xa.shape[1])
    for _ in range(200):
        q = 1 / (1 + np.exp(-(xa @ b)))
        g = xa.T @ (w * (q - t)) + pen * b
        h = (xa * (w * q * (1 - q))[:, None]).T @ xa + np.diag(pen)
        d = np.linalg.solve(h, g)
        b -= d
        if np.max(np.abs(d)) < 1e-13:
            break
    return b


def test_fit_logistic_matches_independent_pipeline(spark, small_dir):
    rows = _frame(spark, small_dir).toPandas()
    train = rows[rows.invoice_date < pd.Timestamp("2025-01-01").date()].reset_index(drop=True)
    x, names = _numpy_design(train)
    y = train.label_recovered_30d.to_numpy(float)
    n, pos = len(y), y.sum()
    w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
    expected = _newton(x, y, w, 1.0)
    got = {(r.feature, r.value): r.coefficient for r in training.fit_logistic_job(spark, small_dir).collect()}
    assert got[("intercept", None)] == pytest.approx(expected[-1], rel=1e-3, abs=1e-4)
    for (f, v), b in zip(names, expected[:-1]):
        assert got[(f, v)] == pytest.approx(b, rel=1e-3, abs=1e-4)


def test_fit_sigmoid_matches_numpy(spark, small_dir):
    from dunning.plans import inputs

    model = inputs.fixed_model(spark, small_dir)
    m = model.members[0]
    test = _frame(spark, small_dir).toPandas()
    test = test[test.invoice_date >= pd.Timestamp("2025-01-01").date()]
    ms = spark.read.parquet(f"{small_dir}/model_members.parquet").where("member_id = 0").first()
    z = (ms.intercept + ms.w_success * (test.result_status == "success").astype(float)
         + ms.w_retries * test.retries.astype(float).fillna(ms.fill_retries)
         + ms.w_prior_rate * test.customer_prior_success_rate.astype(float).fillna(ms.fill_prior_rate)
         + ms.w_amount * test.amount.astype(float).fillna(ms.fill_amount)).to_numpy()
    y = test.label_recovered_30d.to_numpy(float)
    t = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    b = _newton(z[:, None], t, np.ones(len(t)), 0.0)
    row = training.fit_sigmoid_job(spark, small_dir).first()
    assert row.rows == len(t) and m.member_id == 0
    assert row.platt_a == pytest.approx(-b[0], rel=1e-6)
    assert row.platt_b == pytest.approx(-b[1], rel=1e-6)


def test_stratified_folds_brute_force(spark, small_dir):
    folds = training.stratified_folds(spark, small_dir).orderBy("row_number").toPandas()
    assert list(folds.row_number) == list(range(1, len(folds) + 1))
    labels = folds.label_recovered_30d.to_numpy()
    order = list(dict.fromkeys(labels))
    offset, expected = 0, np.empty(len(labels), dtype=int)
    for c in order:
        idx = np.flatnonzero(labels == c)
        n = len(idx)
        sizes = [n // 3 + (1 if (i - offset) % 3 < n % 3 else 0) for i in range(3)]
        expected[idx] = np.repeat(np.arange(3), sizes)
        offset += n
    assert (folds.fold.to_numpy() == expected).all()


def test_approximate_quantiles_within_rank_error(spark, small_dir):
    rows = _frame(spark, small_dir).toPandas()
    train = rows[rows.invoice_date < pd.Timestamp("2025-01-01").date()]
    amounts = np.sort(train.amount.dropna().astype(float).to_numpy())
    n = len(amounts)
    got = training.approx_numeric_medians(spark, small_dir).toPandas().set_index("feature")
    v = got.loc["amount", "median_estimate"]
    assert (amounts < v).sum() < 0.51 * n and (amounts <= v).sum() >= 0.49 * n
    from dunning.plans import profiling

    q = profiling.approx_amount_quantiles(spark, small_dir).orderBy("probability").toPandas()
    assert q.amount_estimate.is_monotonic_increasing
    for p, est in zip(q.probability, q.amount_estimate):
        assert (amounts < est).sum() < (p + 0.001) * n and (amounts <= est).sum() >= (p - 0.001) * n


def test_training_beats_base_rate_and_calibrates(spark, small_dir):
    metrics = {(r.stage, r.metric): r.value for r in training.train_recovery_model(spark, small_dir).collect()}
    rows = _frame(spark, small_dir).toPandas()
    test = rows[rows.invoice_date >= pd.Timestamp("2025-01-01").date()]
    assert metrics[("calibrated", "average_precision")] > test.label_recovered_30d.mean()
    assert 0 < metrics[("calibrated", "brier_score")] < 0.25
    assert set(metrics) == {(s, m) for s in ("uncalibrated", "calibrated") for m in ("average_precision", "brier_score")}


def _training_sorted(train: pd.DataFrame) -> pd.DataFrame:
    from dunning.schema import FEATURE_COLUMNS

    return train.sort_values(FEATURE_COLUMNS, na_position="last", kind="mergesort").reset_index(drop=True)


def test_calibrated_members_match_independent_fits(spark, small_dir):
    folds = training.stratified_folds(spark, small_dir).orderBy("row_number").toPandas()
    rows = _frame(spark, small_dir).toPandas()
    train = _training_sorted(rows[rows.invoice_date < pd.Timestamp("2025-01-01").date()])
    assert list(train.order_id.fillna("~")) == list(folds.order_id.fillna("~"))
    terms = training.fit_calibrated_model(spark, small_dir).toPandas()
    for f in range(3):
        fit_rows = train[folds.fold.to_numpy() != f].reset_index(drop=True)
        held = train[folds.fold.to_numpy() == f].reset_index(drop=True)
        x, names = _numpy_design(fit_rows)
        y = fit_rows.label_recovered_30d.to_numpy(float)
        n, pos = len(y), y.sum()
        w = np.where(y == 1, n / (2 * pos), n / (2 * (n - pos)))
        b = _newton(x, y, w, 1.0)
        mine = terms[terms.member_id == f]
        got = {(r.term, r.value if isinstance(r.value, str) else None): r.estimate for r in mine.itertuples()}
        assert got[("intercept", None)] == pytest.approx(b[-1], rel=1e-3, abs=1e-4)
        for (feat, v), coef in zip(names, b[:-1]):
            assert got[(feat, v)] == pytest.approx(coef, rel=1e-3, abs=1e-4)
        # Platt scaling of this member's margins on its held-out fold.
        xh, hnames = _numpy_design_with(fit_rows, held)
        z = np.c_[xh, np.ones(len(xh))] @ b
        yh = held.label_recovered_30d.to_numpy(float)
        t = np.where(yh == 1, (yh.sum() + 1) / (yh.sum() + 2), 1 / ((1 - yh).sum() + 2))
        s = _newton(z[:, None], t, np.ones(len(t)), 0.0)
        assert got[("platt_a", None)] == pytest.approx(-s[0], rel=1e-4)
        assert got[("platt_b", None)] == pytest.approx(-s[1], rel=1e-4, abs=1e-6)


def _numpy_design_with(train: pd.DataFrame, other: pd.DataFrame):
    """The design of ``other`` with statistics of ``train``."""
    cols, names = [], []
    for f in NUMERIC_FEATURES:
        x = train[f].astype(float)
        if x.notna().sum() == 0:
            continue
        med = float(np.median(x.dropna()))
        xf = x.fillna(med)
        sd = xf.std(ddof=0)
        cols.append(((other[f].astype(float).fillna(med) - xf.mean()) / (sd if sd else 1.0)).to_numpy())
        names.append((f, None))
    for f in CATEGORICAL_FEATURES:
        x = train[f]
        if x.notna().sum() == 0:
            continue
        counts = x.value_counts()
        mode = sorted(counts[counts == counts.max()].index, key=lambda s: s.encode())[0]
        values = sorted(x.fillna(mode).unique(), key=lambda s: s.encode())
        o = other[f].fillna(mode)
        for v in values:
            cols.append((o == v).astype(float).to_numpy())
            names.append((f, v))
    return np.column_stack(cols), names


def test_design_matrix_matches_independent_pipeline(spark, small_dir):
    rows = _frame(spark, small_dir).toPandas()
    cutoff = pd.Timestamp("2025-01-01").date()
    train = _training_sorted(rows[rows.invoice_date < cutoff])
    test = _training_sorted(rows[rows.invoice_date >= cutoff])
    expected = []
    for split, part in (("train", train), ("test", test)):
        x, _ = _numpy_design_with(train, part)
        n_numeric = sum(1 for f in NUMERIC_FEATURES if train[f].notna().any())
        for i in range(len(part)):
            for j in range(x.shape[1]):
                if j < n_numeric or x[i, j] != 0:
                    expected.append((split, i + 1, j + 1, round(float(x[i, j]), 9)))
    got = [(r.split, r.row_number, r.position, round(r.value, 9)) for r in training.design_matrix(spark, small_dir).collect()]
    assert sorted(got) == sorted(expected)
