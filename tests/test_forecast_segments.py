"""Forward segments agree with a plain Python count over hand-made scored customers."""

import pytest

from ledgerwise.operators import segments

SCHEMA = "customer_id string, recency bigint, price_sum double, pred_spend double, pred_prob double"

# Made-up scored customers: probabilities on both cut-offs, recency on the 90-day edge,
# a missing probability, and repeated values.
ROWS = [
    ("a", 0, 10.0, 50.0, 0.9),
    ("b", -89, 20.0, 5.0, 0.1),
    ("c", -90, 30.0, 1.0, 0.1),
    ("d", -10, 40.0, 7.0, 0.2),
    ("e", -300, 50.0, 0.0, 0.5),
    ("f", -5, 60.0, 3.0, None),
    ("g", -5, 60.0, 3.0, 0.05),
]


def _brute(rows, cond):
    chosen = [r for r in rows if cond(r)]
    probs = [r[4] for r in chosen if r[4] is not None]
    return (
        len(chosen),
        sum(r[3] for r in chosen),
        sum(probs) / len(probs) if probs else None,
        sum(r[2] for r in chosen),
    )


def test_forecast_segments_match_brute_force(spark):
    got = {
        r.segment: (r.customers, r.pred_spend_sum, r.mean_prob, r.history_spend_sum)
        for r in segments.forecast_segments(spark.createDataFrame(ROWS, SCHEMA)).collect()
    }
    likely = lambda r: r[4] is not None and r[4] >= 0.5
    at_risk = lambda r: r[1] > -90 and r[4] is not None and r[4] < 0.2
    want = {
        "likely_buyers": _brute(ROWS, likely),
        "at_risk": _brute(ROWS, at_risk),
        "all": _brute(ROWS, lambda r: True),
    }
    assert set(got) == set(want)
    for name, (n, ps, mp, hs) in want.items():
        assert got[name][0] == n
        assert got[name][1] == pytest.approx(ps)
        assert got[name][2] == pytest.approx(mp)
        assert got[name][3] == pytest.approx(hs)


def test_forecast_segments_on_no_rows(spark):
    out = segments.forecast_segments(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r.segment, r.customers, r.pred_spend_sum) for r in out] == [
        ("likely_buyers", 0, 0.0),
        ("at_risk", 0, 0.0),
        ("all", 0, 0.0),
    ]
