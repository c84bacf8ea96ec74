"""Customer lifetime value: who is still active, and what they will spend in the coming year.

The model is BG/NBD. While active, a customer makes repeat purchases at a constant rate, and
after each one leaves for good with a fixed probability. Over all customers, rates follow a
gamma distribution (``r``, ``alpha``) and leaving probabilities a beta distribution (``a``,
``b``). A customer enters the model with three numbers only: repeat purchase days, days from
first to last purchase, and days since the first. Customers are therefore counted per
combination first, and each step of the fit is one short Spark job over those counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = ["repeat_days", "span_days", "age_days"]
NUDGE = 1e-4
"""Change in the logarithm of a parameter from which second derivatives are estimated."""
PASSES = 200


def purchase_rhythm(ledger: DataFrame) -> DataFrame:
    """One row per customer: the three numbers of the model and the mean spend of a purchase day."""
    day = F.col("purchase_date")
    days = ledger.groupBy("customer_id", "purchase_date").agg(F.sum("price").alias("spend"))
    latest = ledger.agg(F.max("purchase_date")).scalar()
    grouped = days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_days"),
        F.min(day).alias("first"),
        F.max(day).alias("last"),
        F.sum("spend").alias("spend"),
    )
    return grouped.select(
        "customer_id",
        "repeat_days",
        F.datediff("last", "first").cast("bigint").alias("span_days"),
        F.datediff(latest, "first").cast("bigint").alias("age_days"),
        (F.col("spend").cast("double") / (F.col("repeat_days") + 1)).alias("day_spend"),
    )


def _running(values: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """For each n in ``upto``, the sum of the first n values."""
    return np.concatenate([[0.0], np.cumsum(values)])[upto]


@dataclass(frozen=True)
class ActivityModel:
    """The fitted distributions of purchase rates and of leaving probabilities."""

    r: float
    alpha: float
    a: float
    b: float

    def _log_odds_left(self, x: np.ndarray, span: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Log-odds that a customer has left; minus infinity without repeat purchases."""
        repeats = np.maximum(x, 1)
        odds = np.log(self.a / (self.b + repeats - 1)) + (self.r + x) * np.log((self.alpha + age) / (self.alpha + span))
        return np.where(x > 0, odds, -np.inf)

    def alive(self, x: np.ndarray, span: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Probability that a customer is still active."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(self._log_odds_left(x, span, age)))

    def likelihood(self, x: np.ndarray, span: np.ndarray, age: np.ndarray) -> np.ndarray:
        """Log-likelihood of each row and its slope in the logarithm of each parameter: 5 columns."""
        r, alpha, a, b = astuple(self)
        i = np.arange(x.max(initial=0))
        left = self._log_odds_left(x, span, age)
        active = self.alive(x, span, age)
        gone = 1 - active
        value = (
            _running(np.log(r + i), x) + r * np.log(alpha) - (r + x) * np.log(alpha + age)
            + _running(np.log(b + i), x) - _running(np.log(a + b + i), x) + np.logaddexp(0, left)
        )
        both = _running(1 / (a + b + i), x)
        last = np.where(x > 0, b + x - 1, 1.0)
        slopes = [
            r * (_running(1 / (r + i), x) + np.log(alpha) - active * np.log(alpha + age) - gone * np.log(alpha + span)),
            r - alpha * (r + x) * (active / (alpha + age) + gone / (alpha + span)),
            gone - a * both,
            b * (_running(1 / (b + i), x) - both - gone / last),
        ]
        return np.column_stack([value, *slopes])

    def expected(self, x: np.ndarray, span: np.ndarray, age: np.ndarray, days: int) -> np.ndarray:
        """Purchase days expected in the next ``days`` days.

        The closed form holds a Gauss hypergeometric function. Euler's transformation gives it
        small parameters, so its series converges for customers with many purchases too.
        """
        r, alpha, a, b = astuple(self)
        a = a if abs(a - 1) > 1e-7 else 1 + 1e-7  # The form has a removable gap at 1.
        z = days / (alpha + age + days)
        p, q, c = a + b - 1 - r, a - 1, a + b + x - 1
        term = p * q * z
        total, n = c + term, 1
        while np.any(np.abs(term) > 1e-15 * np.abs(total)) and n < 100_000:
            term = term * (p + n) * (q + n) / ((c + n) * (n + 1)) * z
            total, n = total + term, n + 1
        return (c - (1 - z) ** q * total) / q * self.alive(x, span, age)


def _measured(counts: DataFrame, models: list[ActivityModel]) -> np.ndarray:
    """Log-likelihood and slopes of every model over all customers, from one pass."""
    names = [f"v{i}" for i in range(5 * len(models))]

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x, span, age = (rows[c].to_numpy() for c in HISTORY)
            sums = [rows["customers"].to_numpy() @ m.likelihood(x, span, age) for m in models]
            yield pd.DataFrame([np.concatenate(sums)], columns=names)

    parts = counts.mapInPandas(partial_sums, ", ".join(f"{n} double" for n in names))
    return np.array(parts.agg(*[F.sum(n) for n in names]).first(), dtype=float).reshape(len(models), 5)


def fit_activity(rhythm: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> ActivityModel:
    """Fit the model to all customers by maximum likelihood, without penalty.

    Newton's method on the logarithms of the parameters. A pass measures the current point
    and its neighbours, from which the next step follows; a step that makes things worse is
    halved. ``keep`` stores the counts that the passes read.
    """
    counts = keep(rhythm.groupBy(*HISTORY).agg(F.count(F.lit(1)).alias("customers")), "rhythm")
    size, age = counts.agg(F.sum("customers"), F.sum(F.col("customers") * F.col("age_days"))).first()
    if not size:
        raise ValueError("the ledger has no customers")
    here = np.log([1.0, max(age / size, 1.0), 1.0, 2.0])
    best, step = None, np.zeros(4)
    nudges = np.vstack([np.zeros(4), NUDGE * np.eye(4), -NUDGE * np.eye(4)])
    for _ in range(PASSES):
        found = _measured(counts, [ActivityModel(*np.exp(here + step + n)) for n in nudges]) / size
        if best is not None and not found[0, 0] >= best - 1e-13:
            step = step / 2
            if np.abs(step).max() < 1e-9:
                break
            continue
        here, best, slope = here + step, found[0, 0], found[0, 1:]
        bend = (found[1:5, 1:] - found[5:9, 1:]) / (2 * NUDGE)
        sizes, directions = np.linalg.eigh((bend + bend.T) / 2)
        step = directions @ ((directions.T @ slope) / np.maximum(np.abs(sizes), 1e-9))
        if slope @ step < 1e-13:
            break
        step = step / max(1.0, np.abs(step).max())
    return ActivityModel(*(float(v) for v in np.exp(here)))


def lifetime_values(rhythm: DataFrame, model: ActivityModel, days: int = 365) -> DataFrame:
    """Every customer's probability of being active, and purchase days and spend expected in ``days`` days."""

    def predict(rows: pd.DataFrame) -> pd.DataFrame:
        x, span, age = (rows[c].to_numpy() for c in HISTORY)
        return pd.DataFrame({"alive": model.alive(x, span, age), "expected": model.expected(x, span, age, days)})

    found = F.pandas_udf(predict, "alive double, expected double")(F.struct(*HISTORY))
    return rhythm.withColumn("_found", found).select(
        "customer_id",
        *HISTORY,
        F.col("_found.alive").alias("alive_prob"),
        F.col("_found.expected").alias("expected_days"),
        "day_spend",
        (F.col("_found.expected") * F.col("day_spend")).alias(f"value_{days}"),
    )
