"""The ledger stream: stop and restart without loss, re-deliveries across batches."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.operators.explore import monthly_revenue
from ledgerwise.sources.purchases import clean_ledger
from ledgerwise.streaming import ledger_stream as S

T0 = dt.datetime(2022, 1, 2, 8, 0)
DAY = dt.timedelta(days=1)

# A made-up feed in three drops: drop 2 re-delivers txn 1 and txn 3 (whose first
# copy had no price), drop 3 holds a purchase loaded 200 days after its day.
DROPS = [
    [
        (1, 10, 20220101, 1, Decimal("5.00"), T0),
        (2, 10, 20220101, 1, Decimal("5.00"), T0),
        (3, 11, 20220101, 1, None, T0),
        (4, 11, 20220230, 1, Decimal("5.00"), T0),
    ],
    [
        (1, 10, 20220101, 1, Decimal("5.00"), T0 + 30 * DAY),
        (3, 11, 20220101, 1, Decimal("6.00"), T0 + 31 * DAY),
        (5, 12, 20220201, 2, Decimal("7.50"), T0 + 31 * DAY),
        (5, 12, 20220201, 2, Decimal("7.50"), T0 + 32 * DAY),
    ],
    [
        (6, 10, 20220601, 1, Decimal("1.00"), T0 + 200 * DAY),
        (7, 13, 20220105, 3, Decimal("0.00"), T0 + 200 * DAY),
    ],
]


def test_stream_restart_equals_batch(spark, scratch):
    landing = f"{scratch}/landing"
    paths = S.LedgerStreamPaths(f"{scratch}/out")
    for i, rows in enumerate(DROPS):
        # One file per drop: the feed delivers files in load order.
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(f"{landing}/drop={i}")
        query = S.start_ledger_stream(
            S.read_feed_stream(spark, landing, files_per_batch=1), paths, compact_every=2
        )
        query.awaitTermination()
    everything = spark.createDataFrame([r for d in DROPS for r in d], schemas.PURCHASES)
    want = sorted(map(tuple, clean_ledger(everything).collect()))
    got = sorted(map(tuple, S.read_clean_ledger(spark, paths).collect()))
    assert got == want
    assert [r[0] for r in got] == [1, 2, 5, 6, 7]

    months = sorted(map(tuple, S.read_monthly_revenue(spark, paths).collect()))
    assert months == sorted(map(tuple, monthly_revenue(clean_ledger(everything)).collect()))

    totals = {r.customer_id: r for r in S.read_customer_totals(spark, paths).collect()}
    assert totals[10].purchases == 3 and totals[10].spend == 11.0
    assert totals[10].last_date == dt.date(2022, 6, 1)
    assert 11 not in totals


def test_replayed_batch_is_idempotent(spark, scratch):
    """Running a batch's step twice under the same id leaves one copy of its output."""
    paths = S.LedgerStreamPaths(f"{scratch}/out")
    step = S._LedgerBatchWriter(paths)
    batch = spark.createDataFrame(DROPS[0], schemas.PURCHASES)
    step(batch, 0)
    step(batch, 0)
    assert S.read_clean_ledger(spark, paths).count() == 2
    assert spark.read.parquet(paths.customers).agg(F.sum("purchases")).first()[0] == 2


def test_snapshots_fold_in_every_partial(spark, scratch):
    paths = S.LedgerStreamPaths(f"{scratch}/out")
    step = S._LedgerBatchWriter(paths, compact_every=2)
    for i, rows in enumerate(DROPS):
        step(spark.createDataFrame(rows, schemas.PURCHASES), i)
    assert S._batch_ids(spark, paths.customer_snapshots) == [1]
    totals = {r.customer_id: (r.purchases, r.spend) for r in S.read_customer_totals(spark, paths).collect()}
    assert totals == {10: (3, 11.0), 12: (1, 7.5), 13: (1, 0.0)}


def test_a_copy_300_days_late_counts_once(spark, scratch):
    paths = S.LedgerStreamPaths(f"{scratch}/out")
    step = S._LedgerBatchWriter(paths)
    first = DROPS[0][0]
    step(spark.createDataFrame([first], schemas.PURCHASES), 0)
    step(spark.createDataFrame([(*first[:5], T0 + 300 * DAY)], schemas.PURCHASES), 1)
    assert S.read_clean_ledger(spark, paths).count() == 1
    assert [r.revenue for r in S.read_monthly_revenue(spark, paths).collect()] == [5]
    assert [(r.purchases, r.spend) for r in S.read_customer_totals(spark, paths).collect()] == [(1, 5.0)]


def test_seen_ids_take_one_file_per_id_range(spark, scratch):
    """However many tasks write a batch, so that the number of files doesn't grow with its square."""
    paths = S.LedgerStreamPaths(f"{scratch}/out")
    rows = [(i * S.ID_RANGE // 10, *DROPS[0][0][1:]) for i in range(50)]
    batch = spark.createDataFrame(rows, schemas.PURCHASES).repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        S._LedgerBatchWriter(paths)(batch, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    seen = spark.read.parquet(paths.seen_ids)
    assert seen.count() == 50 and len(seen.inputFiles()) == 5
