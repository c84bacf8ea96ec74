"""The training run on a small grid: steps run on demand, survive stops and reload."""

import datetime as dt
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.operators import segments
from ledgerwise.operators.features import feature_table
from ledgerwise.plans import jobs
from ledgerwise.plans import models as M
from ledgerwise.plans.ltv_run import LtvRun
from ledgerwise.plans.storage import ModelStore, TableStore, export_segment_csv
from ledgerwise.plans.workspace import published

SMALL = {"rates": (0.1, 0.5), "k": 2, "settings": M.TreeSettings(trees=2)}


@pytest.fixture()
def ledger(spark):
    """40 customers who buy monthly; every other one stops before the holdout."""
    start = dt.date(2022, 1, 5)
    rows = [
        (c * 10 + m, c, start + dt.timedelta(days=30 * m), 1, Decimal(c % 7 + 1), None)
        for c in range(40)
        for m in range(9 if c % 2 else 5)
    ]
    return spark.createDataFrame(rows, schemas.LEDGER)


def test_a_stopped_search_leaves_nothing_behind_that_is_trusted(ledger, scratch, monkeypatch):
    run, save = LtvRun(ledger, scratch, **SMALL), ModelStore.save
    monkeypatch.setattr(ModelStore, "save", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run.search("spend")
    monkeypatch.setattr(ModelStore, "save", save)
    assert run.search("spend").count() == 2


def test_outputs_reload_and_other_settings_are_another_run(ledger, scratch):
    run = LtvRun(ledger, scratch, **SMALL)
    first = sorted(map(tuple, run.predictions.collect()))
    assert len(first) == 40 and run.fold_scores.count() == 8
    assert sorted(map(tuple, LtvRun(ledger, scratch, **SMALL).predictions.collect())) == first
    assert {r.model for r in run.importance("spend").collect()} <= {"spend"}
    assert LtvRun(ledger, scratch, **{**SMALL, "k": 3}).root != run.root


def test_another_horizon_trains_scores_and_segments(ledger, scratch):
    run = LtvRun(ledger, scratch, **SMALL, horizon=60)
    rows = segments.segment_flags(run.predictions, 60).collect()
    assert len(rows) == 40 and run.root != LtvRun(ledger, scratch, **SMALL).root
    for r in rows:
        assert r.spend_actual_vs_pred == pytest.approx(r.spend_60_total - r.pred_spend)
        assert r.at_risk == (r.recency > -90 and r.pred_prob < 0.2) and r.missed == (r.spend_60_total == 0)
        assert r.spend_60_flag == r.customer_id % 2


def test_scores_of_a_later_period_ignore_what_happened_in_it(ledger, scratch):
    """Models trained on the period before give the same scores whatever is spent after the cutoff."""
    cutoff = dt.date(2022, 1, 5) + dt.timedelta(days=240 - 90)
    raised = ledger.withColumn("price", F.expr(f"cast(if(purchase_date > '{cutoff}', price * 9, price) as decimal(18,2))"))
    scores = []
    for name, rows in (("plain", ledger), ("raised", raised)):
        run = LtvRun(rows, f"{scratch}/{name}", **SMALL, origin=1)
        later = run.scored(feature_table(rows))
        scores.append(sorted((r.customer_id, r.pred_spend, r.pred_prob) for r in later.collect()))
        report = {r["rows"]: r for r in segments.score_report({"training": run.predictions, "test": later}).collect()}
        assert report["test"].n == report["training"].n == 40 and report["test"].mae > 0
    assert scores[0] == scores[1]


def test_a_save_that_stops_halfway_keeps_the_earlier_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.save("t", spark.range(5))
    fails = spark.range(8).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.save("t", fails)
    assert store.load("t").count() == 5
    store.save("t", store.load("t").union(spark.range(5, 7)))
    assert store.load("t").count() == 7 and len(store.versions("t")) == 2


def test_a_half_written_output_is_built_again(spark, scratch):
    def stops(folder):
        spark.range(3).write.parquet(folder)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        published(spark, scratch, stops)
    folder = published(spark, scratch, lambda to: spark.range(10).write.parquet(to))
    assert spark.read.parquet(folder).count() == 10
    assert published(spark, scratch, stops) == folder


@pytest.mark.parametrize("single_file", [True, False])
def test_exported_csv_reads_back(spark, scratch, single_file):
    rows = spark.createDataFrame([(1, -5.5, "a,b"), (2, None, 'say "so"')], "id bigint, delta double, note string")
    back = export_segment_csv(rows.repartition(2), f"{scratch}/csv", single_file)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    assert len(back.inputFiles()) == (1 if single_file else 2)
    lines = [r.value for r in spark.read.text(f"{scratch}/csv").collect()]
    assert lines.count("id,delta,note") == len(back.inputFiles())


def test_jobs_for_another_horizon_and_a_later_period(spark, data_root, monkeypatch):
    """Both jobs on the smallest data set, with few and small trees."""
    small = partial(LtvRun, **{**SMALL, "rates": (0.5,)})
    monkeypatch.setattr(jobs, "LtvRun", small)
    folder = f"{data_root}/sf0.001"
    sixty = jobs.sixty_day_ltv_run(spark, folder)
    assert sixty.columns[5:] == [
        "spend_60_total", "spend_60_flag", "pred_spend", "pred_prob", "spend_actual_vs_pred", "at_risk", "missed"
    ]
    assert sixty.count() == jobs.feature_table(spark, folder, 60).count()

    later = jobs.out_of_time_evaluation(spark, folder)
    targets = ["customer_id", "spend_90_total", "spend_90_flag"]
    assert later.select(targets).exceptAll(jobs.feature_table(spark, folder).select(targets)).isEmpty()
    assert segments.purchase_auc(later).first()["auc"] > 0.5
