"""The typed feed: date parsing, re-deliveries, incomplete rows, profile."""

import datetime as dt
from decimal import Decimal

from ledgerwise import schemas
from ledgerwise.sources import purchases

T0 = dt.datetime(2022, 1, 2, 8, 0)
DAY = dt.timedelta(days=1)

# Feed rows made up for the tests: a re-delivery, a re-delivery whose first copy
# misses its price, genuine repeats, a free purchase and bad date codes.
FEED = [
    (1, 10, 20220101, 1, Decimal("5.00"), T0),
    (1, 10, 20220101, 1, Decimal("5.00"), T0 + 20 * DAY),
    (2, 10, 20220101, 1, Decimal("5.00"), T0),
    (3, 11, 20220230, 1, Decimal("7.00"), T0),
    (4, 11, 202201, 1, Decimal("7.00"), T0),
    (5, 11, 20221301, 1, Decimal("7.00"), T0),
    (6, 12, None, 1, Decimal("7.00"), T0),
    (7, 12, 20220105, None, Decimal("7.00"), T0),
    (8, 12, 20220105, 2, None, T0),
    (8, 12, 20220105, 2, Decimal("9.99"), T0 + 3 * DAY),
    (9, 13, 20220107, 3, Decimal("0.00"), T0 + 5 * DAY),
]


def feed(spark):
    return spark.createDataFrame(FEED, schemas.PURCHASES)


def test_dates_parse_or_become_null(spark):
    got = {(r.txn_id, r.date_code): r.purchase_date for r in purchases.parse_purchase_dates(feed(spark)).collect()}
    assert got[(1, 20220101)] == dt.date(2022, 1, 1)
    assert got[(3, 20220230)] is None and got[(4, 202201)] is None
    assert got[(5, 20221301)] is None and got[(6, None)] is None
    assert len(purchases.parse_purchase_dates(feed(spark)).collect()) == len(FEED)


def test_drop_incomplete_keeps_every_complete_row(spark):
    ids = sorted(r.txn_id for r in purchases.drop_incomplete_purchases(feed(spark)).collect())
    assert ids == [1, 1, 2, 8, 9]


def test_clean_ledger_first_delivery_then_drop(spark):
    rows = {r.txn_id: r for r in purchases.clean_ledger(feed(spark)).collect()}
    # txn 8's first copy has no price, so the transaction is dropped.
    assert sorted(rows) == [1, 2, 9]
    assert rows[1].loaded_at == T0
    assert rows[9].price == Decimal("0.00")


def test_redelivery_report(spark):
    rep = {r.txn_id: r for r in purchases.redelivery_report(feed(spark)).collect()}
    assert sorted(rep) == [1, 8]
    assert not rep[1].content_differs and rep[8].content_differs
    assert rep[1].deliveries == 2 and rep[1].last_loaded_at == T0 + 20 * DAY


def test_redelivery_with_equal_nulls_does_not_differ(spark):
    # Two copies that both miss the price, made up for the test.
    rows = [(1, 10, None, 1, None, T0), (1, 10, None, 1, None, T0 + DAY)]
    rep = purchases.redelivery_report(spark.createDataFrame(rows, schemas.PURCHASES)).first()
    assert rep.content_differs is False


def test_profile(spark):
    prof = {(r.stage, r.column_name): r for r in purchases.profile_purchases(feed(spark)).collect()}
    assert prof[("raw", "date_code")].non_null == 10 and prof[("raw", "date_code")].row_count == 11
    assert prof[("raw", "price")].data_type == "decimal(18,2)"
    assert prof[("clean", "purchase_date")].data_type == "date"
    assert prof[("clean", "txn_id")].row_count == 3
