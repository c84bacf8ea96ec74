"""The activity model behind lifetime values: recovery of planted parameters and simulated futures."""

import numpy as np
import pytest

from ledgerwise.plans.lifetime import ActivityModel, fit_activity, lifetime_values
from ledgerwise.plans.workspace import stored

TRUE = ActivityModel(0.8, 40.0, 1.4, 3.0)


def simulate(n, days, ahead, seed):
    """Made-up customers who buy and leave as the model says: repeats, span, age and later purchases."""
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(n):
        rate, leave = rng.gamma(TRUE.r, 1 / TRUE.alpha), rng.beta(TRUE.a, TRUE.b)
        age = int(rng.integers(100, days))
        at, last, repeats, later = 0.0, 0.0, 0, 0
        while True:
            at += rng.exponential(1 / rate)
            if at > age + ahead:
                break
            if at <= age:
                repeats, last = repeats + 1, at
            else:
                later += 1
            if rng.random() < leave:
                break
        rows.append((repeats, last, age, later))
    return np.array(rows)


def test_slopes_match_differences():
    x, span, age = np.array([0, 1, 4, 30]), np.array([0, 9, 80, 400]), np.array([50, 300, 90, 500])
    at = np.log([0.8, 40.0, 1.4, 3.0])
    found = TRUE.likelihood(x, span, age)
    for i in range(4):
        h = 1e-6 * np.eye(4)[i]
        up, down = (ActivityModel(*np.exp(at + s)).likelihood(x, span, age)[:, 0] for s in (h, -h))
        assert found[:, i + 1] == pytest.approx((up - down) / 2e-6, rel=1e-5, abs=1e-7)


def test_expected_purchases_match_simulated_ones():
    rows = simulate(40_000, 700, 365, 1)
    x = rows[:, 0].astype(int)
    guess = TRUE.expected(x, rows[:, 1], rows[:, 2], 365)
    for some in (x == 0, x == 1, x > 4):
        assert guess[some].mean() == pytest.approx(rows[some, 3].mean(), rel=0.08)


def test_fit_finds_planted_parameters(spark):
    rows = simulate(20_000, 700, 0, 2)
    people = [(i, int(x), int(round(span)), int(age), 10.0) for i, (x, span, age, _) in enumerate(rows)]
    rhythm = spark.createDataFrame(people, "customer_id bigint, repeat_days bigint, span_days bigint, age_days bigint, day_spend double")
    model = fit_activity(rhythm, stored)
    assert (model.r, model.alpha) == pytest.approx((TRUE.r, TRUE.alpha), rel=0.12)
    assert model.a / (model.a + model.b) == pytest.approx(TRUE.a / (TRUE.a + TRUE.b), rel=0.1)
    values = lifetime_values(rhythm, model).where("repeat_days = 0").collect()
    assert values and all(v.alive_prob == 1 and v.value_365 == pytest.approx(10 * v.expected_days) for v in values)
