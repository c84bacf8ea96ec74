"""Physical plans stay on the JVM and never sort all rows in one task."""

import contextlib
import io

import pytest

from ledgerwise.plans import jobs

JOBS = [
    "feature_table",
    "horizon_feature_tables",
    "cohort_monthly_activity",
    "monthly_revenue",
    "likely_buyers",
    "purchase_auc",
    "residual_sweep",
    "kfold_assign",
    "ledger_text_ingest",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.feature_table(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<customer_id:bigint,purchase_date:date,price:decimal(18,2)>" in plan


def test_ranking_is_range_partitioned(spark, data_root):
    from ledgerwise.functions.ranking import global_rank
    from pyspark.sql import functions as F

    df = spark.range(1000).withColumn("k", F.col("id") % 7)
    plan = _plan(global_rank(df, [F.col("k"), F.col("id")], buckets=4))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
