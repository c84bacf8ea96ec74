"""Distributed ranks and folds against brute-force versions."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.functions.ranking import global_rank, ordered_scan, top_rows
from ledgerwise.operators import folds


def _scores(spark, n, seed=7):
    rnd = random.Random(seed)
    rows = [(i, round(rnd.random(), 1), rnd.randint(0, 1)) for i in range(1, n + 1)]
    rnd.shuffle(rows)
    return rows, spark.createDataFrame(rows, "customer_id long, p double, flag int")


@pytest.mark.parametrize("buckets", [1, 3, 8])
def test_global_rank_equals_sorted_position(spark, buckets):
    rows, df = _scores(spark, 300)
    got = {r.customer_id: r.rank for r in global_rank(df, [F.col("p").desc(), F.col("customer_id")], buckets=buckets).collect()}
    want = {cid: i + 1 for i, (cid, _, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want


def test_ranks_within_groups_and_group_sizes(spark):
    rows, df = _scores(spark, 200)
    out = global_rank(df, [F.col("customer_id")], within=["flag"], size_col="m", buckets=4).collect()
    for flag in (0, 1):
        ids = sorted(r[0] for r in rows if r[2] == flag)
        got = {r.customer_id: (r.rank, r.m) for r in out if r.flag == flag}
        assert got == {cid: (i + 1, len(ids)) for i, cid in enumerate(ids)}


def test_running_sum(spark):
    rows, df = _scores(spark, 120)
    out = ordered_scan(df, [F.col("customer_id")], rank_col=None, sums={"cum": F.col("flag")}, buckets=5)
    got = {r.customer_id: r.cum for r in out.collect()}
    total, want = 0, {}
    for cid, _, flag in sorted(rows):
        total += flag
        want[cid] = total
    assert got == want


def _ntile_folds(ids, k):
    n = len(ids)
    q, m = divmod(n, k)
    out, start = {}, 0
    for f in range(k):
        size = q + 1 if f < m else q
        for cid in ids[start : start + size]:
            out[cid] = f
        start += size
    return out


@settings(max_examples=8, deadline=None)
@given(n=st.integers(min_value=5, max_value=60), seed=st.integers(0, 1000))
def test_kfold_sizes_and_contiguity(spark, n, seed):
    rows, df = _scores(spark, n, seed)
    got = {r.customer_id: r.fold for r in folds.kfold_assign(df, 5, buckets=3).collect()}
    assert got == _ntile_folds(sorted(r[0] for r in rows), 5)


def test_stratified_folds_per_class(spark):
    rows, df = _scores(spark, 97)
    df = df.withColumnRenamed("flag", "spend_90_flag")
    got = {r.customer_id: r.fold for r in folds.stratified_kfold_assign(df, k=5, buckets=2).collect()}
    want = {}
    for flag in (0, 1):
        want.update(_ntile_folds(sorted(r[0] for r in rows if r[2] == flag), 5))
    assert got == want


@pytest.mark.parametrize(
    ("k", "flags", "want"),
    [
        # Both classes split evenly: one buyer and two non-buyers in either fold.
        (2, [1, 0, 0, 1, 0, 0], [0, 0, 0, 1, 1, 1]),
        # Dealt out in turn, fold 0 gets two of three non-buyers and one of two buyers.
        (2, [0, 0, 0, 1, 1], [0, 0, 1, 0, 1]),
        # Seven rows over three folds: buyers take folds 0 and 1, non-buyers 2, 1 and 2 places.
        (3, [1, 1, 0, 0, 0, 0, 0], [0, 1, 0, 0, 1, 2, 2]),
    ],
)
def test_unshuffled_stratified_folds_worked_by_hand(spark, k, flags, want):
    df = spark.createDataFrame(list(enumerate(flags)), "customer_id bigint, spend_90_flag int")
    got = folds.unshuffled_stratified_folds(df, k=k, buckets=2).orderBy("customer_id").collect()
    assert [r.fold for r in got] == want


def test_order_categories(spark):
    df = spark.createDataFrame(
        [("m", "b", 2.0), ("m", "a", 2.0), ("m", "c", 1.0), ("n", "a", 5.0)], "model string, feature string, value double"
    )
    got = {(r.model, r.feature): r.position for r in folds.order_categories(df, "feature", "value", "model").collect()}
    assert got == {("m", "c"): 1, ("m", "a"): 2, ("m", "b"): 3, ("n", "a"): 1}


@pytest.mark.parametrize("n", [0, 1, 7, 300, 450])
def test_top_rows_equal_sorted_prefix(spark, n):
    rows, df = _scores(spark, 300)
    got = sorted((r.rank, r.customer_id) for r in top_rows(df, [F.col("p").desc(), F.col("customer_id")], n, buckets=4).collect())
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))[:n]
    assert got == [(i + 1, cid) for i, (cid, _, _) in enumerate(ordered)]
