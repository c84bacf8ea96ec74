"""Tables stored in order: ranks without a shuffle, and filters that skip what they rule out."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerwise.functions.sorted_tables import SortedTable, write_sorted
from ledgerwise.operators import folds, segments


@pytest.fixture(scope="module")
def people():
    """Made-up scores with many ties, a few without a probability."""
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 500)
    return [(i, rng.choice([None, 0.1, 0.2, 0.5, rng.random()]), rng.randrange(2)) for i in ids]


@pytest.fixture()
def table(spark, scratch, people):
    rows = spark.createDataFrame(people, "customer_id bigint, pred_prob double, spend_90_flag int").repartition(7)
    write_sorted(rows, segments.by_probability(), f"{scratch}/sorted", files=5)
    return SortedTable(spark, f"{scratch}/sorted")


def _positions(rows):
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    return {r[0]: i for i, r in enumerate(ordered, 1)}


def test_rank_is_the_place_in_the_files(table, people):
    assert len(table.rows.inputFiles()) > 1
    ranked = table.ranked()
    assert {r.customer_id: r.rank for r in ranked.collect()} == _positions(people)
    # The rows themselves are numbered where they are.
    assert "row_number" not in ranked._jdf.queryExecution().optimizedPlan().toString()


def test_ranks_among_filtered_rows(table, people):
    some = table.where(F.col("pred_prob") < 0.4).where(F.col("spend_90_flag") == 1)
    kept = [r for r in people if r[1] is not None and r[1] < 0.4 and r[2] == 1]
    assert {r.customer_id: r.rank for r in some.ranked().collect()} == _positions(kept)


def test_ranks_restart_in_each_group(table, people):
    got = {r.customer_id: (r.rank, r.n) for r in table.ranked(within=["spend_90_flag"], size_col="n").collect()}
    for flag in (0, 1):
        group = [r for r in people if r[2] == flag]
        assert {i: got[i] for i, *_ in group} == {i: (p, len(group)) for i, p in _positions(group).items()}


def test_empty_table(spark, scratch):
    rows = spark.createDataFrame([], "customer_id bigint, pred_prob double")
    write_sorted(rows, segments.by_probability(), f"{scratch}/none")
    assert SortedTable(spark, f"{scratch}/none").ranked().count() == 0


def test_folds_of_stored_and_loose_features_agree(spark, scratch, people):
    rows = spark.createDataFrame(people, "customer_id bigint, pred_prob double, spend_90_flag int")
    write_sorted(rows, [F.col("customer_id")], f"{scratch}/by_id", files=3)
    stored = SortedTable(spark, f"{scratch}/by_id")
    for assign in (folds.kfold_assign, folds.stratified_kfold_assign, folds.unshuffled_stratified_folds):
        assert sorted(assign(stored).collect()) == sorted(assign(rows).collect())


def test_threshold_reads_only_what_may_lie_below_it(spark, scratch):
    rows = spark.range(10_000).select(
        F.col("id").alias("customer_id"), (F.hash("id") % 1000).cast("double").alias(segments.RESIDUAL)
    )
    write_sorted(rows, segments.by_residual(), f"{scratch}/residuals", files=8)
    kept = segments.residual_segment(SortedTable(spark, f"{scratch}/residuals").rows, -900.0)
    want = rows.where(F.col(segments.RESIDUAL) <= -900).count()
    assert len(kept.collect()) == want
    scan = kept._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert want <= scan.metrics().apply("numOutputRows").value() <= 2_500
