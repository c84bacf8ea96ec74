"""The hand-made export: parsing, features, exploration and segments by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.operators import explore, features, segments
from ledgerwise.sources import ledger_text
from tests.support import F1_LINES, lines_df

D = dt.date


@pytest.fixture(scope="module")
def ledger(spark):
    accepted = ledger_text.accepted_lines(lines_df(spark, F1_LINES))
    return ledger_text.text_ledger(accepted).cache()


def test_parse_keeps_eleven_lines_and_rejects_the_short_one(spark):
    lines = lines_df(spark, F1_LINES)
    assert ledger_text.accepted_lines(lines).count() == 11
    rejected = ledger_text.rejected_lines(lines).collect()
    assert [r.line for r in rejected] == ["00007 19970601 1"]


def test_first_purchase_tie_goes_to_earlier_line(ledger):
    row = explore.first_purchase(ledger).where("customer_id = 3").first()
    assert (row.first_txn_id, row.quantity, float(row.price)) == (1, 2, 30.0)


def test_customers_in_order_of_appearance(ledger):
    rows = explore.distinct_customers(ledger, buckets=3).orderBy("appearance_rank").collect()
    assert [r.customer_id for r in rows] == [3, 1, 2, 4, 5, 6]
    top = explore.first_n_customers(ledger, 4).orderBy("appearance_rank").collect()
    assert [r.customer_id for r in top] == [3, 1, 2, 4]


def test_cohort_range_and_monthly_revenue_with_empty_months(ledger):
    r = explore.cohort_range(ledger).first()
    assert (r.earliest_first_date, r.latest_first_date) == (D(1997, 1, 1), D(1998, 6, 30))
    months = {r.month_start: r.revenue for r in explore.monthly_revenue(ledger).collect()}
    assert len(months) == 18
    assert months[D(1997, 1, 1)] == 52 and months[D(1997, 3, 1)] == 50
    assert months[D(1998, 1, 1)] == 38 and months[D(1998, 4, 1)] == 45
    assert months[D(1998, 6, 1)] == 40 and months[D(1997, 2, 1)] == 0
    assert sum(months.values()) == 225


def test_cutoff_and_feature_table(ledger):
    cut = features.split_cutoff(ledger).first()
    assert (cut.last_date, cut.cutoff_date) == (D(1998, 6, 30), D(1998, 4, 1))
    got = {r.customer_id: tuple(r)[1:] for r in features.feature_table(ledger).collect()}
    assert got == {
        1: (-455, 1, 12.0, 12.0, 0.0, 0),
        2: (0, 2, 70.0, 35.0, 25.0, 1),
        3: (-441, 2, 40.0, 20.0, 0.0, 0),
        4: (-90, 1, 8.0, 8.0, 0.0, 1),
        6: (-89, 2, 30.0, 15.0, 0.0, 0),
    }


def test_recency_anchor_is_latest_history_date_not_cutoff(spark):
    without_cutoff_day = [line for i, line in enumerate(F1_LINES) if i != 4]
    ledger = ledger_text.text_ledger(ledger_text.accepted_lines(lines_df(spark, without_cutoff_day)))
    got = {r.customer_id: r.recency for r in features.feature_table(ledger).collect()}
    assert got == {1: -366, 2: -298, 3: -352, 4: -1, 6: 0}


def test_history_and_holdout_partition_the_ledger(ledger):
    hist = features.history_window(ledger)
    hold = features.holdout_window(ledger)
    assert hist.count() + hold.count() == ledger.count()
    assert hist.join(hold, "txn_id").count() == 0


def test_horizon_and_backtest_tables_agree_with_feature_table(ledger):
    base = features.feature_table(ledger)
    h90 = features.horizon_feature_tables(ledger, (90,)).where("horizon = 90").drop("horizon")
    b0 = features.backtest_feature_tables(ledger).where("origin = 0").drop("origin", "cutoff_date")
    assert sorted(map(tuple, h90.collect())) == sorted(map(tuple, base.collect()))
    assert sorted(map(tuple, b0.collect())) == sorted(map(tuple, base.collect()))


@pytest.fixture(scope="module")
def predictions(spark, ledger):
    # Hand-picked scores, made up for the tests.
    scores = spark.createDataFrame(
        [
            (1, 650.5, 0.05, None),
            (2, 20.0, 0.20, None),
            (3, 300.0, 0.10, None),
            (4, -2.0, 0.10, None),
            (6, 5.0, 0.19, None),
        ],
        schemas.CUSTOMER_SCORES,
    )
    return segments.spend_residual(segments.attach_scores(features.feature_table(ledger), scores)).cache()


def test_residual_and_segment_bound_is_inclusive(predictions):
    res = {r.customer_id: r.spend_actual_vs_pred for r in predictions.collect()}
    assert res == {1: -650.5, 2: 5.0, 3: -300.0, 4: 2.0, 6: -5.0}
    seg = segments.residual_segment(predictions, -300)
    assert sorted(r.customer_id for r in seg.collect()) == [1, 3]
    assert segments.residual_segment(predictions).count() == 5


def test_rankings(predictions):
    likely = segments.likely_buyers(predictions, buckets=2).orderBy("rank").collect()
    assert [r.customer_id for r in likely] == [2, 6, 3, 4, 1]
    risk = segments.at_risk_customers(predictions).collect()
    assert [r.customer_id for r in risk] == [6]
    missed = segments.missed_opportunities(predictions, buckets=3).orderBy("rank").collect()
    assert [r.customer_id for r in missed] == [1, 3, 6, 4]
    assert [r.rank for r in missed] == [1, 2, 3, 4]
    top = segments.likely_buyers(predictions, limit=3).orderBy("rank").collect()
    assert [(r.rank, r.customer_id) for r in top] == [(1, 2), (2, 6), (3, 3)]
    assert segments.missed_opportunities(predictions, limit=10).count() == 4
    assert segments.at_risk_customers(predictions, limit=0).count() == 0


def test_metrics(predictions):
    assert segments.spend_mae(predictions).first().mae == pytest.approx(192.5)
    auc = segments.purchase_auc(predictions).first()
    assert (auc.n_pos, auc.n_neg) == (2, 3)
    assert auc.auc == pytest.approx(0.75)


def test_breakpoints_and_sweep(predictions):
    points = segments.residual_breakpoints(predictions).orderBy("point").collect()
    assert [r.threshold for r in points] == [-651, -578, -505, -432, -360, -287, -214, -141, -68, 5]
    assert points[-1].customers == 5 and points[0].customers == 0
    sweep = segments.residual_sweep(predictions, buckets=2).orderBy("threshold").collect()
    assert [(r.threshold, r.label, r.customers) for r in sweep] == [
        (-600, "$-600", 1),
        (-300, "$-300", 2),
        (0, "$0", 3),
    ]


def test_overview_and_calibration(predictions):
    over = {r.segment: r for r in segments.segment_overview(predictions).collect()}
    assert over["likely_buyers"].customers == 0 and over["likely_buyers"].mean_prob is None
    assert over["at_risk"].customers == 1 and over["missed"].customers == 4
    bands = {r.band: r.customers for r in segments.probability_calibration(predictions).collect()}
    assert bands == {0: 1, 1: 3, 2: 1}


def test_more_splits_add_nothing_to_the_pass_over_the_ledger(ledger):
    """What that pass holds per customer decides how much memory its tasks take."""

    def sums(origins: int) -> int:
        table = features.backtest_feature_tables(ledger, origins)
        plan = table._jdf.queryExecution().optimizedPlan().toString().splitlines()
        return [line.count("sum(") for line in plan if "Aggregate [customer_id" in line][-1]

    assert sums(2) == sums(6)
