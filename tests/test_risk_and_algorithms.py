"""Changes of the at-risk list, and the comparison of algorithms."""

import random

import pytest

from ledgerwise.operators.segments import at_risk_changes


def test_at_risk_changes_worked_by_hand(spark):
    columns = "customer_id bigint, recency bigint, pred_prob double"
    before = [(1, -10, 0.1), (2, -10, 0.1), (3, -10, 0.2), (4, -90, 0.1)]
    now = [(1, -40, 0.1), (2, -90, 0.1), (3, -40, 0.19), (4, -120, 0.1), (5, -1, 0.1), (6, -1, 0.9)]
    got = at_risk_changes(spark.createDataFrame(before, columns), spark.createDataFrame(now, columns))
    changes = {r.customer_id: r.change for r in got.collect()}
    assert changes == {1: "stayed", 2: "left", 3: "entered", 4: "none", 5: "entered", 6: "none"}
    assert got.where("customer_id = 5").first().recency_before is None
