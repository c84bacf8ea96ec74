"""Time split, recency / frequency / monetary features and holdout targets.

The cutoff comes from the data: the latest purchase date minus the horizon. The
cutoff day belongs to history, so the holdout covers exactly ``horizon`` days.
Recency is measured from the latest *history* date of anyone, which can be earlier
than the cutoff. Frequency counts ledger rows, not days, and prices are summed as
stored (the amount of the whole purchase), never multiplied by quantity.

The feature table groups each customer's sums per period with conditional
aggregates for the history and holdout sides; ``frequency > 0`` then keeps exactly
the history customers, which is what a left join of targets onto features gives.
Scalars such as the cutoff are scalar subqueries, which Spark evaluates once and
inlines, so no join against a one-row table is needed.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.schemas import FEATURES

HORIZON = 90


def _last_date(ledger: DataFrame) -> Column:
    return ledger.agg(F.max("purchase_date")).scalar()


def cutoff_date(ledger: DataFrame, horizon: int = HORIZON) -> Column:
    """Scalar column: the latest purchase date minus ``horizon`` days."""
    return F.date_sub(_last_date(ledger), horizon)


def split_cutoff(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row: ``last_date`` and ``cutoff_date`` = last_date minus the horizon."""
    return ledger.agg(F.max("purchase_date").alias("last_date")).select(
        "last_date", F.date_sub("last_date", horizon).alias("cutoff_date")
    )


def history_window(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Ledger rows dated on or before the cutoff, the cutoff day included."""
    return ledger.where(F.col("purchase_date") <= cutoff_date(ledger, horizon)).select(
        "txn_id", "customer_id", "purchase_date", "quantity", "price"
    )


def holdout_window(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Ledger rows dated strictly after the cutoff."""
    return ledger.where(F.col("purchase_date") > cutoff_date(ledger, horizon)).select(
        "txn_id", "customer_id", "purchase_date", "quantity", "price"
    )


def spend_targets(holdout: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per holdout buyer: total spend after the cutoff and a flag of 1."""
    return holdout.groupBy("customer_id").agg(
        F.sum("price").cast("double").alias(f"spend_{horizon}_total"),
        F.lit(1).cast("int").alias(f"spend_{horizon}_flag"),
    )


def customer_recency(history: DataFrame) -> DataFrame:
    """Days from the latest history date of anyone to each customer's last purchase (<= 0)."""
    anchor = history.agg(F.max("purchase_date")).scalar()
    return history.groupBy("customer_id").agg(
        F.datediff(F.max("purchase_date"), anchor).cast("bigint").alias("recency")
    )


def customer_frequency(history: DataFrame) -> DataFrame:
    """Number of history rows per customer; same-day and repeated purchases each count."""
    return history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency"))


def customer_monetary(history: DataFrame) -> DataFrame:
    """Sum and mean of price per history purchase, summed exactly as decimals."""
    return history.groupBy("customer_id").agg(
        F.sum("price").cast("double").alias("price_sum"),
        (F.sum("price").cast("double") / F.count(F.lit(1))).alias("price_mean"),
    )


def rfm_features(history: DataFrame) -> DataFrame:
    """Recency, frequency, price_sum and price_mean of every history customer, in one pass."""
    anchor = history.agg(F.max("purchase_date")).scalar()
    total = F.sum("price").cast("double")
    n = F.count(F.lit(1))
    return history.groupBy("customer_id").agg(
        F.datediff(F.max("purchase_date"), anchor).cast("bigint").alias("recency"),
        n.alias("frequency"),
        total.alias("price_sum"),
        (total / n).alias("price_mean"),
    )


@dataclass(frozen=True)
class Split:
    """A time split: history up to ``cutoff``, holdout after it, up to ``end`` if there is one."""

    key: int
    cutoff: Column
    end: Column | None = None


def _split_features(
    ledger: DataFrame, splits: Sequence[Split], key_name: str, total_name: str, flag_name: str
) -> DataFrame:
    """Feature tables for several time splits from one aggregation per customer.

    The dates of the splits cut the ledger into periods. Purchases are first added up per customer
    and period, which takes little memory for each of them, and only those sums are grouped with
    conditional aggregates for every split. The result, one row per customer, is then expanded to
    one row per split.
    """
    spark = ledger.sparkSession
    day = F.col("purchase_date")
    # The dates of the splits become columns first: Spark refuses subqueries inside aggregate
    # functions when the ledger comes from a step with random order.
    dates = {f"c{i}": split.cutoff for i, split in enumerate(splits)}
    dates |= {f"e{i}": split.end for i, split in enumerate(splits) if split.end is not None}
    dated = [date.alias(name) for name, date in dates.items()]
    ledger = ledger.select("customer_id", "purchase_date", "price", *dated)
    # All purchases of a period lie on the same side of every date, so its latest day stands for them.
    period = reduce(operator.add, [(F.col(name) < day).cast("int") for name in dates])
    periods = (
        ledger.groupBy("customer_id", period.alias("period"))
        .agg(F.count(F.lit(1)).alias("n"), F.max(day).alias("purchase_date"), F.sum("price").alias("price"))
        # A set number of parts: the sums are small, but the table of aggregates they grow into isn't.
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "customer_id")
        .select("*", *dated)
    )
    sides = []
    for i, split in enumerate(splits):
        ahead = day > F.col(f"c{i}")
        sides.append((day <= F.col(f"c{i}"), ahead if split.end is None else ahead & (day <= F.col(f"e{i}"))))
    # The latest history date of anyone, per split.
    anchors = ledger.agg(
        F.struct(*[F.max(F.when(past, day)).alias(f"a{i}") for i, (past, _) in enumerate(sides)])
    ).scalar()
    grouped = periods.groupBy("customer_id").agg(
        *[
            F.struct(
                F.coalesce(F.sum(F.when(past, F.col("n"))), F.lit(0)).alias("frequency"),
                F.max(F.when(past, day)).alias("last"),
                F.sum(F.when(past, F.col("price"))).alias("spent"),
                F.sum(F.when(ahead, F.col("price"))).alias("target"),
                F.coalesce(F.sum(F.when(ahead, F.col("n"))), F.lit(0)).alias("target_rows"),
            ).alias(f"s{i}")
            for i, (past, ahead) in enumerate(sides)
        ]
    )
    return _per_split(grouped, anchors, splits, key_name, total_name, flag_name)


def _per_split(
    grouped: DataFrame, anchors: Column, splits: Sequence[Split], key_name: str, total_name: str, flag_name: str
) -> DataFrame:
    """Feature tables from one row per customer that has a struct ``s0``, ``s1``, ... for each split."""
    expanded = grouped.select(
        "customer_id",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(split.key).alias("key"),
                        split.cutoff.alias("cutoff"),
                        anchors[f"a{i}"].alias("anchor"),
                        F.col(f"s{i}").alias("of"),
                    )
                    for i, split in enumerate(splits)
                ]
            )
        ).alias("split"),
    ).where("split.of.frequency > 0")
    price_sum = F.col("split.of.spent").cast("double")
    return expanded.select(
        F.col("split.key").cast("int").alias(key_name),
        F.col("split.cutoff").alias("cutoff_date"),
        "customer_id",
        F.datediff("split.of.last", "split.anchor").cast("bigint").alias("recency"),
        F.col("split.of.frequency").alias("frequency"),
        price_sum.alias("price_sum"),
        (price_sum / F.col("split.of.frequency")).alias("price_mean"),
        F.coalesce(F.col("split.of.target").cast("double"), F.lit(0.0)).alias(total_name),
        (F.col("split.of.target_rows") > 0).cast("int").alias(flag_name),
    )


def feature_table(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """History RFM features of every history customer with its holdout targets.

    Customers seen only in the holdout get no row; history customers without holdout
    rows get a total of 0 and a flag of 0. A customer whose holdout purchases were
    all free has a total of 0 and a flag of 1.
    """
    splits = [Split(horizon, cutoff_date(ledger, horizon))]
    out = _split_features(ledger, splits, "_h", f"spend_{horizon}_total", f"spend_{horizon}_flag")
    return out.drop("_h", "cutoff_date")


def horizon_feature_tables(
    ledger: DataFrame, horizons: Sequence[int] = (30, 60, 90, 180)
) -> DataFrame:
    """The feature table for several holdout horizons at once, keyed by ``horizon``."""
    splits = [Split(int(h), cutoff_date(ledger, int(h))) for h in horizons]
    return _split_features(ledger, splits, "horizon", "spend_total", "spend_flag").drop("cutoff_date")


def backtest_feature_tables(
    ledger: DataFrame, origins: int = 4, horizon: int = HORIZON
) -> DataFrame:
    """Feature tables at rolling cutoffs, each with its own holdout of ``horizon`` days.

    Origin k ends the ledger at ``L - horizon * k`` (L the latest date) and cuts it
    ``horizon`` days before that end. Origin 0 is the ordinary feature table.
    """
    splits = [
        Split(k, cutoff_date(ledger, horizon * (k + 1)), cutoff_date(ledger, horizon * k)) for k in range(origins)
    ]
    return _split_features(ledger, splits, "origin", f"spend_{horizon}_total", f"spend_{horizon}_flag")


def monthly_snapshots(ledger: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Features as they could have been known on the first of each month, with the spend that followed.

    A purchase is known on a snapshot day when it was made and had arrived before that
    day (UTC). Late records therefore join the features only from the month after their
    arrival, and rows without an arrival time never do. The targets count all purchases
    of the ``horizon`` days from the snapshot day on, however late they arrived. Snapshots
    run from the second month of the ledger to the last one whose holdout is complete.

    Purchases are first reduced to what changes for a customer from one snapshot to the next.
    Running totals then hold until the next change, so the rows of all snapshots are only
    written out at the end and never shuffled.
    """
    day = F.col("purchase_date")
    span = ledger.agg(
        F.struct(
            F.add_months(F.trunc(F.min(day), "month"), 1).alias("first"),
            F.trunc(F.date_sub(F.max(day), horizon - 1), "month").alias("last"),
        )
    ).scalar()
    month = F.expr("INTERVAL 1 MONTH")
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    known_from = F.add_months(F.trunc(F.greatest(day, arrived), "month"), 1)
    earliest = F.date_sub(day, horizon - 1)
    first_of_month = F.when(F.dayofmonth(earliest) == 1, earliest).otherwise(F.add_months(F.trunc(earliest, "month"), 1))
    # A purchase is known from one snapshot on and a target of those from ``since`` to ``upto``.
    placed = ledger.select(
        "customer_id",
        "purchase_date",
        "price",
        F.when(F.col("loaded_at").isNotNull(), F.greatest(known_from, span["first"])).alias("known_from"),
        F.greatest(first_of_month, span["first"]).alias("since"),
        F.least(F.trunc(day, "month"), span["last"]).alias("upto"),
    )
    periods = placed.groupBy("customer_id", "known_from", "since", "upto").agg(
        F.count(F.lit(1)).alias("n"), F.max(day).alias("latest"), F.sum("price").alias("paid")
    )
    ahead = F.when(F.col("since") <= F.col("upto"), F.sequence("since", "upto", month))
    snapshot = F.col("snapshot_date")
    is_new = snapshot == F.col("known_from")
    is_target = snapshot.between(F.col("since"), F.col("upto")) & F.col("customer_id").isNotNull()
    changes = (
        periods.repartition("customer_id")
        .withColumn("snapshot_date", F.explode(F.array_union(F.array("known_from"), F.coalesce(ahead, F.array("known_from")))))
        .where(snapshot <= span["last"])
        .groupBy("customer_id", "snapshot_date")
        .agg(
            F.sum(F.when(is_new, F.col("n"))).alias("n"),
            F.max(F.when(is_new, F.col("latest"))).alias("latest"),
            F.sum(F.when(is_new, F.col("paid"))).alias("paid"),
            F.sum(F.when(is_target, F.col("paid"))).cast("double").alias("target"),
        )
    )
    in_order = Window.partitionBy("customer_id").orderBy("snapshot_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "customer_id",
        snapshot.alias("changed"),
        F.coalesce(F.add_months(F.lead("snapshot_date").over(in_order), -1), span["last"]).alias("until"),
        F.sum("n").over(so_far).alias("frequency"),
        F.max("latest").over(so_far).alias("last"),
        F.sum("paid").over(so_far).cast("double").alias("price_sum"),
        "target",
    ).where("frequency > 0")
    # The latest known date of anyone: one row per month.
    anchors = (
        placed.groupBy("known_from")
        .agg(F.max(day).alias("latest"))
        .where(F.col("known_from") <= span["last"])
        .select(F.explode(F.sequence(F.col("known_from"), span["last"], month)).alias("snapshot_date"), "latest")
        .groupBy("snapshot_date")
        .agg(F.max("latest").alias("anchor"))
    )
    target = F.when(snapshot == F.col("changed"), F.col("target"))
    return (
        totals.withColumn("snapshot_date", F.explode(F.sequence("changed", "until", month)))
        .join(F.broadcast(anchors), "snapshot_date")
        .select(
            "snapshot_date",
            "customer_id",
            F.datediff("last", "anchor").cast("bigint").alias("recency"),
            "frequency",
            "price_sum",
            (F.col("price_sum") / F.col("frequency")).alias("price_mean"),
            F.coalesce(target, F.lit(0.0)).alias(f"spend_{horizon}_total"),
            target.isNotNull().cast("int").alias(f"spend_{horizon}_flag"),
        )
    )


def forecast_features(ledger: DataFrame) -> DataFrame:
    """RFM features over the whole ledger, no holdout, anchored at its latest date."""
    return rfm_features(ledger)


def model_input_rows(features: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Training rows per model: the four features as an array, in fixed order, and the label."""
    vector = F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features")
    spend = features.select(
        F.lit("spend").alias("label_name"),
        "customer_id",
        vector,
        F.col(f"spend_{horizon}_total").cast("double").alias("label"),
    )
    purchase = features.select(
        F.lit("purchase").alias("label_name"),
        "customer_id",
        vector,
        F.col(f"spend_{horizon}_flag").cast("double").alias("label"),
    )
    return spend.unionByName(purchase)


def approx_feature_quantiles(
    features: DataFrame,
    probabilities: Sequence[float] = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of each feature, from one mergeable-sketch aggregation.

    ``percentile_approx`` returns values the feature takes, with rank error about
    ``1 / accuracy`` of the row count.
    """
    probs = [float(p) for p in probabilities]
    sketch = features.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
            for c in FEATURES
        ]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in FEATURES)
    stacked = sketch.select(F.expr(f"stack({len(FEATURES)}, {pairs}) as (feature, values)"))
    p_array = F.array(*[F.lit(p) for p in probs])
    return stacked.select(
        "feature",
        F.explode(F.arrays_zip(p_array.alias("p"), F.col("values").alias("value"))).alias("z"),
    ).select("feature", F.col("z.p").alias("p"), F.col("z.value").alias("value"))


def rfm_scores(
    rfm: DataFrame, levels: int = 5, accuracy: int = 10000
) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to ``levels`` (higher is better).

    Cut points are approximate quantiles of each measure, found by one sketch
    aggregation and used as a scalar. A score is 1 plus the number of cut points
    strictly below the value, so equal values always share a score; the three
    scores are joined into a cell label such as ``"545"``.
    """
    probs = [i / levels for i in range(1, levels)]
    measures = {"recency": "r_score", "frequency": "f_score", "price_sum": "m_score"}
    cuts = rfm.agg(
        F.struct(
            *[
                F.percentile_approx(F.col(m).cast("double"), probs, accuracy).alias(m)
                for m in measures
            ]
        )
    ).scalar()

    def score_of(measure: str):
        value = F.col(measure).cast("double")
        above = [F.when(cuts[measure][i] < value, 1).otherwise(0) for i in range(levels - 1)]
        total = F.lit(1)
        for flag in above:
            total = total + flag
        return total.cast("int")

    scored = rfm.select(
        "customer_id",
        "recency",
        "frequency",
        "price_sum",
        *[score_of(m).alias(score) for m, score in measures.items()],
    )
    return scored.withColumn(
        "rfm_cell", F.concat(*[F.col(s).cast("string") for s in measures.values()])
    )
