"""Degenerate inputs give empty typed tables or clear errors, never wrong rows."""

import pytest

from ledgerwise.operators import explore, features, segments
from ledgerwise.plans import models as M
from ledgerwise.sources import ledger_text
from tests.support import lines_df

# Made-up export spanning fewer days than the horizon.
SHORT = ["00001 20220101 1 5.00", "00002 20220115 1 6.00", "00001 20220120 2 7.00"]


def _ledger(spark, lines):
    return ledger_text.text_ledger(ledger_text.accepted_lines(lines_df(spark, lines)))


def test_short_ledger_has_no_history(spark):
    ledger = _ledger(spark, SHORT)
    ft = features.feature_table(ledger)
    assert ft.count() == 0
    assert ft.columns == [
        "customer_id", "recency", "frequency", "price_sum", "price_mean", "spend_90_total", "spend_90_flag",
    ]
    assert features.holdout_window(ledger).count() == 3
    assert explore.monthly_revenue(ledger).count() == 1


def test_empty_predictions(spark):
    ft = features.feature_table(_ledger(spark, SHORT)).withColumn("pred_spend", features.F.lit(0.0)).withColumn(
        "pred_prob", features.F.lit(0.5)
    )
    res = segments.spend_residual(ft)
    assert segments.residual_sweep(res).count() == 0
    assert segments.likely_buyers(res).count() == 0
    auc = segments.purchase_auc(res).first()
    assert (auc.n_pos, auc.n_neg, auc.auc) == (0, 0, None)
    assert [r.customers for r in segments.segment_overview(res).collect()] == [0, 0, 0]


def test_tuning_needs_rows_in_every_fold(spark):
    rows = spark.createDataFrame(
        [(1, -1, 1, 5.0, 5.0, 0.0, 0), (2, 0, 2, 6.0, 3.0, 1.0, 1)],
        "customer_id long, recency long, frequency long, price_sum double, price_mean double, "
        "spend_90_total double, spend_90_flag int",
    )
    with pytest.raises(ValueError, match="folds"):
        M.tune_spend_model(rows, rates=(0.1,), k=5, settings=M.TreeSettings(trees=2))


def test_folds_with_fewer_rows_than_folds(spark):
    from ledgerwise.operators import folds

    df = spark.createDataFrame([(i, i % 2) for i in range(1, 4)], "customer_id long, spend_90_flag int")
    assert sorted(r.fold for r in folds.kfold_assign(df, 5).collect()) == [0, 1, 2]
    assert sorted(r.fold for r in folds.stratified_kfold_assign(df, k=5).collect()) == [0, 0, 1]
