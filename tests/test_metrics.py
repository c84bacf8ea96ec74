"""Exact AUC, sweep and quantile operators against brute-force versions."""

import random

import pytest

from ledgerwise.operators import segments


def _preds(spark, n, seed):
    rnd = random.Random(seed)
    rows = [
        (i, rnd.choice([0.0, 1.0, 2.5, 4.0]) * 100, round(rnd.random(), 1), rnd.randint(0, 1))
        for i in range(1, n + 1)
    ]
    df = spark.createDataFrame(rows, "customer_id long, spend_90_total double, pred_prob double, spend_90_flag int")
    return rows, df


def _auc(rows):
    pos = [r[2] for r in rows if r[3] == 1]
    neg = [r[2] for r in rows if r[3] == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_auc_equals_pair_count(spark, seed):
    rows, df = _preds(spark, 150, seed)
    got = segments.purchase_auc(df, buckets=3).first()
    assert got.auc == pytest.approx(_auc(rows), abs=1e-12)


def test_auc_null_for_one_class(spark):
    df = spark.createDataFrame([(1, 0.0, 0.3, 1), (2, 0.0, 0.4, 1)], "customer_id long, spend_90_total double, pred_prob double, spend_90_flag int")
    row = segments.purchase_auc(df).first()
    assert (row.n_pos, row.n_neg, row.auc) == (2, 0, None)


def test_sweep_matches_brute_force(spark):
    rnd = random.Random(5)
    res = [rnd.uniform(-2000, 1500) for _ in range(200)] + [-600.0, 300.0, 0.0]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(res)], "customer_id long, spend_actual_vs_pred double")
    got = [(r.threshold, r.customers) for r in segments.residual_sweep(df, buckets=4).orderBy("threshold").collect()]
    import math

    lo, hi = math.floor(min(res)), math.floor(max(res))
    marks = [m for m in range(-3000, 3000, 300) if lo <= m < hi]
    assert got == [(m, sum(1 for r in res if r <= m)) for m in marks]


def test_residual_quantiles_rank_error(spark):
    rnd = random.Random(9)
    res = [rnd.gauss(0, 100) for _ in range(2000)]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(res)], "customer_id long, spend_actual_vs_pred double")
    ordered = sorted(res)
    for row in segments.approx_residual_quantiles(df).collect():
        assert row.customers == sum(1 for r in res if r <= row.threshold)
        assert abs(ordered.index(row.threshold) + 1 - row.p * len(res)) <= 0.01 * len(res) + 1
