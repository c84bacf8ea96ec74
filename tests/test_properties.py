"""Invariants of the jobs over the smallest data set and random repartitionings."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.operators import explore, features, segments
from ledgerwise.sources.purchases import clean_ledger, read_purchases
from ledgerwise.sources.scores import read_customer_scores


@pytest.fixture(scope="module")
def feed(spark, data_root):
    return read_purchases(spark, f"{data_root}/sf0.001/purchases.parquet").cache()


@pytest.fixture(scope="module")
def ledger(feed):
    return clean_ledger(feed).cache()


def test_history_and_holdout_partition(ledger):
    hist = features.history_window(ledger).count()
    hold = features.holdout_window(ledger).count()
    assert hist + hold == ledger.count() and hold > 0


def test_monthly_revenue_sums_to_total(ledger):
    total = float(ledger.agg(F.sum("price")).first()[0])
    months = explore.monthly_revenue(ledger).agg(F.sum("revenue")).first()[0]
    assert months == pytest.approx(total)


def test_largest_recency_is_zero_and_targets_are_consistent(ledger):
    ft = features.feature_table(ledger)
    row = ft.agg(F.max("recency"), F.min("frequency"), F.count_if((F.col("spend_90_flag") == 0) & (F.col("spend_90_total") != 0))).first()
    assert tuple(row) == (0, 1, 0)


def test_segments_grow_with_threshold(spark, data_root, ledger):
    scores = read_customer_scores(spark, f"{data_root}/sf0.001/customer_scores.parquet")
    res = segments.spend_residual(segments.attach_scores(features.feature_table(ledger), scores)).cache()
    sizes = [segments.residual_segment(res, t).count() for t in (-500, -100, 0, 100, 10_000)]
    assert sizes == sorted(sizes)
    assert segments.residual_segment(res).count() == res.count()
    points = [r.customers for r in segments.residual_breakpoints(res).orderBy("point").collect()]
    top = res.agg(F.floor(F.max(segments.RESIDUAL))).first()[0]
    assert points == sorted(points)
    assert points[-1] == res.where(F.col(segments.RESIDUAL) <= top).count()


@settings(max_examples=4, deadline=None)
@given(parts=st.integers(min_value=1, max_value=13), seed=st.integers(0, 99))
def test_repartitioning_changes_no_result(spark, feed, parts, seed):
    shuffled = feed.orderBy(F.rand(seed)).repartition(parts)
    a = clean_ledger(feed)
    b = clean_ledger(shuffled)
    for op in (features.feature_table, explore.first_purchase, explore.distinct_customers):
        assert sorted(map(tuple, op(a).collect())) == sorted(map(tuple, op(b).collect()))


def test_rfm_scores_follow_cut_points(ledger):
    rfm = features.forecast_features(ledger)
    scored = features.rfm_scores(rfm).collect()
    assert len(scored) == rfm.count()
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = {
        m: rfm.agg(F.percentile_approx(F.col(m).cast("double"), probs, 10000)).first()[0]
        for m in ("recency", "frequency", "price_sum")
    }
    for r in scored:
        for m, score in (("recency", r.r_score), ("frequency", r.f_score), ("price_sum", r.m_score)):
            assert score == 1 + sum(1 for c in cuts[m] if c < getattr(r, m))
        assert r.rfm_cell == f"{r.r_score}{r.f_score}{r.m_score}"
