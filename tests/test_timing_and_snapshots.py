"""Purchase rhythm and monthly snapshots, on ledgers small enough to work out by hand."""

import datetime as dt
import re
from decimal import Decimal

from ledgerwise import schemas
from ledgerwise.operators.explore import monthly_revenue, next_purchase_timing
from ledgerwise.operators.features import monthly_snapshots


def _ledger(spark, rows):
    """Rows of (customer, day bought, price, moment of arrival)."""
    full = [(i, c, dt.date.fromisoformat(day), 1, Decimal(price), arrived) for i, (c, day, price, arrived) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.LEDGER)


def _at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_rhythm_is_the_median_gap_between_purchase_days(spark):
    rows = [
        (1, "2022-01-01", 5, None),
        (1, "2022-01-01", 5, None),  # a second purchase that day adds no gap
        (1, "2022-01-04", 0, None),
        (1, "2022-01-08", 5, None),  # gaps 3 and 4: due 3.5 days later, rounded up
        (2, "2022-01-20", 5, None),
        (3, "2022-01-10", 5, None),
        (3, "2022-01-31", 5, None),
    ]
    got = {r.customer_id: tuple(r)[1:] for r in next_purchase_timing(_ledger(spark, rows)).collect()}
    assert got[1] == (3, dt.date(2022, 1, 8), 3.5, dt.date(2022, 1, 12), 19)
    assert got[2] == (1, dt.date(2022, 1, 20), None, None, None)
    assert got[3] == (2, dt.date(2022, 1, 31), 21.0, dt.date(2022, 2, 21), 0)


def test_snapshots_know_only_what_had_arrived(spark):
    rows = [
        (1, "2022-01-10", 10, _at("2022-01-11T00:00:00")),
        (1, "2022-01-20", 20, _at("2022-02-01T00:00:00")),  # arrives with the snapshot, so a month late
        (2, "2022-01-31", 40, _at("2022-01-31T23:59:59")),
        (1, "2022-02-01", 0, _at("2022-06-01T00:00:00")),  # free, on the snapshot day
        (2, "2022-03-03", 7, None),  # day 31 of a 30-day holdout
        (2, "2022-03-30", 8, _at("2022-03-30T12:00:00")),
    ]
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in monthly_snapshots(_ledger(spark, rows), 30).collect()}
    assert got == {
        ("2022-02-01", 1): (-21, 1, 10.0, 10.0, 0.0, 1),
        ("2022-02-01", 2): (0, 1, 40.0, 40.0, 0.0, 0),
        ("2022-03-01", 1): (-11, 2, 30.0, 15.0, 0.0, 0),
        ("2022-03-01", 2): (0, 1, 40.0, 40.0, 15.0, 1),
    }


def test_months_without_purchases_show_as_zero(spark):
    rows = [(1, "2021-11-30", 3, None), (1, "2022-02-01", 4, None)]
    got = [(str(r.month_start), r.revenue) for r in monthly_revenue(_ledger(spark, rows)).orderBy("month_start").collect()]
    assert got == [("2021-11-01", 3.0), ("2021-12-01", 0.0), ("2022-01-01", 0.0), ("2022-02-01", 4.0)]
    assert monthly_revenue(_ledger(spark, [])).collect() == []
    assert monthly_snapshots(_ledger(spark, [])).collect() == []
    assert next_purchase_timing(_ledger(spark, [])).collect() == []


def test_rows_repeated_for_each_snapshot_are_not_shuffled(spark):
    plan = monthly_snapshots(_ledger(spark, []))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(customer_id" in plan
    assert not re.search(r"hashpartitioning\([^)]*snapshot_date#\d+, customer_id|hashpartitioning\(customer_id#\d+L?, snapshot_date", plan)
