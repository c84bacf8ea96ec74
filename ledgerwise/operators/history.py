"""Running totals per customer and day, from which any time split can be looked up.

A row holds from its day until the day before the customer's next purchase. The row valid on
a cutoff therefore has the customer's frequency and spend as of that day, and what two such
rows differ by is what the customer bought in between. The table has one row per customer and
purchase day, so looking up several cutoffs costs one pass over it and none over the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators.features import HORIZON, Split, _per_split, cutoff_date
from ledgerwise.schemas import feature_table_columns

EXACT = "decimal(28,2)"


def customer_history(ledger: DataFrame) -> DataFrame:
    """customer_id, valid_from, valid_to (null for the latest row), and purchases and spend so far.

    Days are summed up before the running totals, so a customer with very many purchases has
    no more rows than days. Repeated and free purchases count.
    """
    days = ledger.groupBy("customer_id", F.col("purchase_date").alias("valid_from")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("paid")
    )
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "customer_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"),
        F.sum("n").over(so_far).alias("purchases"),
        F.sum("paid").over(so_far).cast("double").alias("spend"),
    )


def _looked_up(history: DataFrame, splits: Sequence[Split], key: str, total: str, flag: str) -> DataFrame:
    """Feature tables for several time splits, from the history table alone."""
    day = F.col("valid_from")
    dates = {f"c{i}": split.cutoff for i, split in enumerate(splits)}
    dates |= {f"e{i}": split.end for i, split in enumerate(splits) if split.end is not None}
    rows = history.select(
        "customer_id", "valid_from", "purchases", F.col("spend").cast(EXACT).alias("spend"), *[d.alias(n) for n, d in dates.items()]
    )
    anchors = rows.agg(
        F.struct(*[F.max(F.when(day <= F.col(f"c{i}"), day)).alias(f"a{i}") for i in range(len(splits))])
    ).scalar()
    # A later row includes every earlier one, so the row valid on a day is the latest up to it.
    row = F.struct("valid_from", "purchases", "spend")
    latest = rows.groupBy("customer_id").agg(
        *[F.max(F.when(day <= F.col(f"c{i}"), row)).alias(f"at{i}") for i in range(len(splits))],
        *[F.max(F.when(day <= F.col(f"e{i}"), row) if s.end is not None else row).alias(f"end{i}") for i, s in enumerate(splits)],
    )

    def growth(i: int, of: str) -> Column:
        return F.coalesce(F.col(f"end{i}")[of], F.lit(0)) - F.coalesce(F.col(f"at{i}")[of], F.lit(0))

    grouped = latest.select(
        "customer_id",
        *[
            F.struct(
                F.coalesce(F.col(f"at{i}")["purchases"], F.lit(0)).alias("frequency"),
                F.col(f"at{i}")["valid_from"].alias("last"),
                F.col(f"at{i}")["spend"].alias("spent"),
                growth(i, "spend").alias("target"),
                growth(i, "purchases").alias("target_rows"),
            ).alias(f"s{i}")
            for i in range(len(splits))
        ],
    )
    return _per_split(grouped, anchors, splits, key, total, flag)


def _cutoff(history: DataFrame, days: int) -> Column:
    return cutoff_date(history.select(F.col("valid_from").alias("purchase_date")), days)


def feature_table(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """What ``features.feature_table`` gives for the ledger behind ``history``."""
    total, flag = f"spend_{horizon}_total", f"spend_{horizon}_flag"
    found = _looked_up(history, [Split(horizon, _cutoff(history, horizon))], "_h", total, flag)
    return found.select(feature_table_columns(horizon))


def horizon_feature_tables(history: DataFrame, horizons: Sequence[int] = (30, 60, 90, 180)) -> DataFrame:
    """What ``features.horizon_feature_tables`` gives for the ledger behind ``history``."""
    splits = [Split(int(h), _cutoff(history, int(h))) for h in horizons]
    return _looked_up(history, splits, "horizon", "spend_total", "spend_flag").drop("cutoff_date")


def backtest_feature_tables(history: DataFrame, origins: int = 4, horizon: int = HORIZON) -> DataFrame:
    """What ``features.backtest_feature_tables`` gives for the ledger behind ``history``."""
    splits = [Split(k, _cutoff(history, horizon * (k + 1)), _cutoff(history, horizon * k)) for k in range(origins)]
    return _looked_up(history, splits, "origin", f"spend_{horizon}_total", f"spend_{horizon}_flag")
