"""Lookups in the history table equal the ledger's own tables; incremental loads equal a full one."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerwise import schemas
from ledgerwise.operators import features, history
from ledgerwise.plans import ledger_store
from ledgerwise.plans.jobs import _ledger
from ledgerwise.plans.ledger_store import LedgerStore
from ledgerwise.plans.storage import TableStore
from ledgerwise.sources.purchases import clean_ledger


@pytest.mark.parametrize("name", ["feature_table", "horizon_feature_tables", "backtest_feature_tables"])
def test_tables_from_history_equal_those_from_the_ledger(spark, data_root, name):
    ledger = _ledger(spark, f"{data_root}/sf0.001")
    past = history.customer_history(ledger)
    looked_up, computed = getattr(history, name)(past), getattr(features, name)(ledger)
    assert looked_up.columns == computed.columns
    assert sorted(map(tuple, looked_up.collect())) == sorted(map(tuple, computed.collect()))


def delivery(rng, txn, month):
    """One made-up feed row; some lack a price or have a date that doesn't exist."""
    day = rng.choice([20220105, 20220230, 20220311])
    price = None if rng.random() < 0.2 else Decimal(rng.randrange(50))
    return txn, txn % 7, day, 1, price, dt.datetime(2022, month, rng.randrange(1, 28), rng.randrange(24))


def test_loads_in_any_order_equal_a_full_load(spark, scratch, monkeypatch):
    rng = random.Random(2)
    months = {m: [delivery(rng, txn, m) for txn in rng.sample(range(60), 25)] for m in range(1, 6)}
    for month, rows in months.items():
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(f"{scratch}/in/{month}")
    store, seen = LedgerStore(spark, f"{scratch}/ledger", range_ids=20), []

    def check():
        whole = clean_ledger(spark.createDataFrame([r for m in seen for r in months[m]], schemas.PURCHASES))
        assert sorted(map(tuple, store.ledger().drop("delivery_file").collect())) == sorted(map(tuple, whole.collect()))

    for batch in ([5, 2], [4], [1]):
        assert len(store.load([f"{scratch}/in/{m}" for m in batch])) == len(batch)
        seen += batch
        check()
    assert store.load([f"{scratch}/in/{m}" for m in seen]) == []

    save = TableStore.save
    monkeypatch.setattr(TableStore, "save", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        store.load([f"{scratch}/in/3"])
    check()
    monkeypatch.setattr(TableStore, "save", save)
    assert len(store.load([f"{scratch}/in"])) == 1
    seen.append(3)
    check()


def test_a_load_rewrites_only_the_ranges_it_touches(spark, scratch):
    rng = random.Random(4)
    for name, ids in (("a", range(0, 40)), ("b", range(20, 30))):
        rows = [delivery(rng, txn, 1) for txn in ids]
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(f"{scratch}/in/{name}")
    store = LedgerStore(spark, f"{scratch}/ledger", range_ids=10)
    store.load([f"{scratch}/in/a"])
    before = store._folders()
    store.load([f"{scratch}/in/b"])
    assert {r for r, folder in store._folders().items() if folder != before[r]} == {"2"}


def test_a_load_leaves_earlier_rows_where_they_are_until_a_range_has_many_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(ledger_store, "MOST_PARTS", 2)
    rng = random.Random(5)
    store, seen, parts = LedgerStore(spark, f"{scratch}/ledger", range_ids=100), [], []
    for month in (3, 1, 2, 4):
        rows = [delivery(rng, txn, month) for txn in rng.sample(range(30), 15)]
        spark.createDataFrame(rows, schemas.PURCHASES).coalesce(1).write.parquet(f"{scratch}/in/{month}")
        before = store._folders().get("0", [])
        store.load([f"{scratch}/in/{month}"])
        now, seen = store._folders()["0"], seen + rows
        parts.append((len(now), set(before) <= set(now)))
        whole = clean_ledger(spark.createDataFrame(seen, schemas.PURCHASES))
        assert sorted(map(tuple, store.ledger().drop("delivery_file").collect())) == sorted(map(tuple, whole.collect()))
    assert parts == [(1, True), (2, True), (1, False), (2, True)]
