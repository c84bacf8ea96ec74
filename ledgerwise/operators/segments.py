"""Predictions, spend residuals, ranked marketing segments and score quality.

A predictions table is the feature table with ``pred_spend`` and ``pred_prob``
attached. The residual ``spend_actual_vs_pred`` is actual minus predicted spend, so
negative means the customer spent less than predicted. Rankings break ties by
customer id and keep every row unless a ``limit`` asks for the top n. They take a plain
DataFrame, which the distributed ranker orders, or a table stored in the order asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.ranking import ordered_scan
from ledgerwise.functions.sorted_tables import SortedTable, ranked
from ledgerwise.schemas import FEATURE_TABLE_COLUMNS, target_columns

RESIDUAL = "spend_actual_vs_pred"


def attach_scores(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Feature rows joined to stored scores; customers missing on either side are left out."""
    return features.join(
        scores.select("customer_id", "pred_spend", "pred_prob"), "customer_id"
    ).select(*FEATURE_TABLE_COLUMNS, "pred_spend", "pred_prob")


def spend_residual(predictions: DataFrame, horizon: int = 90) -> DataFrame:
    """Predictions with ``spend_actual_vs_pred``: actual minus predicted spend in the ``horizon`` days."""
    return predictions.withColumn(RESIDUAL, F.col(target_columns(horizon)[0]) - F.col("pred_spend"))


def is_at_risk(days: int = 90, max_prob: float = 0.2) -> Column:
    """Bought within the last ``days`` days but is unlikely to buy again; both bounds are strict."""
    return (F.col("recency") > -days) & (F.col("pred_prob") < F.lit(max_prob))


def at_risk_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Who became a recent but unlikely buyer between two scoring runs, and who no longer is.

    Both runs hold customer_id, recency and pred_prob. Every customer of the later run gets a
    ``change``: entered, left, stayed or none. Those the earlier run lacks weren't at risk then.
    """
    then = before.select("customer_id", F.col("recency").alias("recency_before"), F.col("pred_prob").alias("prob_before"), is_at_risk().alias("was"))
    later = now.select("customer_id", F.col("recency").alias("recency_now"), F.col("pred_prob").alias("prob_now"), is_at_risk().alias("is"))
    was, now_is = F.coalesce("was", F.lit(False)), F.col("is")
    change = F.when(was & now_is, "stayed").when(now_is, "entered").when(was, "left").otherwise("none")
    return later.join(then, "customer_id", "left").select(
        "customer_id", "recency_before", "prob_before", "recency_now", "prob_now", change.alias("change")
    )


def is_missed(horizon: int = 90) -> Column:
    """Spent nothing in the holdout."""
    return F.col(target_columns(horizon)[0]) == 0.0


def segment_flags(predictions: DataFrame, horizon: int = 90) -> DataFrame:
    """Predictions with their residual and whether the customer is ``at_risk`` or ``missed``."""
    return spend_residual(predictions, horizon).withColumns({"at_risk": is_at_risk(), "missed": is_missed(horizon)})


def residual_segment(residuals: DataFrame, max_delta: float | None = None) -> DataFrame:
    """Predictions whose residual is at most ``max_delta``, inclusive; by default all that have one."""
    residual = F.col(RESIDUAL)
    return residuals.where(residual.isNotNull() if max_delta is None else residual <= float(max_delta))


def scatter_points(residuals: DataFrame, max_delta: float | None = None) -> DataFrame:
    """Data behind the frequency-against-probability scatter, coloured by residual."""
    return residual_segment(residuals, max_delta).select(
        "customer_id", "frequency", "pred_prob", RESIDUAL, "spend_90_total", "pred_spend"
    )


def residual_bounds(residuals: DataFrame) -> DataFrame:
    """One row: smallest and largest residual and the number of predictions."""
    return residuals.agg(
        F.min(RESIDUAL).alias("min_residual"),
        F.max(RESIDUAL).alias("max_residual"),
        F.count(F.lit(1)).alias("n"),
    )


def by_probability() -> list[Column]:
    """Highest purchase probability first."""
    return [F.col("pred_prob").desc(), F.col("customer_id")]


def by_predicted_spend() -> list[Column]:
    """Highest predicted spend first."""
    return [F.col("pred_spend").desc(), F.col("customer_id")]


def by_residual() -> list[Column]:
    """Lowest residual first, so that a threshold skips the files above it."""
    return [F.col(RESIDUAL), F.col("customer_id")]


def _ranked(
    rows: DataFrame | SortedTable, order: Sequence[Column], limit: int | None, buckets: int | None
) -> DataFrame:
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    in_order = ranked(rows, order, buckets=buckets)
    return in_order if limit is None else in_order.where(F.col("rank") <= limit)


def likely_buyers(
    predictions: DataFrame | SortedTable, limit: int | None = None, buckets: int | None = None
) -> DataFrame:
    """Predictions ranked by purchase probability, highest first; all, or the top ``limit``."""
    return _ranked(predictions, by_probability(), limit, buckets).select(
        "rank", "customer_id", "pred_prob", "pred_spend", "recency", "frequency", "spend_90_total"
    )


def at_risk_customers(
    predictions: DataFrame | SortedTable,
    days: int = 90,
    max_prob: float = 0.2,
    limit: int | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Recent buyers unlikely to buy: recency > -days and pred_prob < max_prob, both strict.

    Ranked by pred_prob, highest first; all of them, or the top ``limit``.
    """
    kept = predictions.where(is_at_risk(days, max_prob))
    return _ranked(kept, by_probability(), limit, buckets).select(
        "rank", "customer_id", "recency", "pred_prob", "pred_spend", "frequency", "spend_90_total"
    )


def missed_opportunities(
    predictions: DataFrame | SortedTable, limit: int | None = None, buckets: int | None = None
) -> DataFrame:
    """Customers with zero holdout spend by predicted spend, highest first; all, or the top ``limit``."""
    kept = predictions.where(is_missed())
    return _ranked(kept, by_predicted_spend(), limit, buckets).select(
        "rank", "customer_id", "pred_spend", "pred_prob", "spend_90_flag", "frequency", "price_sum"
    )


def spend_mae(predictions: DataFrame, horizon: int = 90) -> DataFrame:
    """One row: number of predictions and mean absolute error of pred_spend."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col(target_columns(horizon)[0]) - F.col("pred_spend"))).alias("mae"),
    )


def purchase_auc(
    predictions: DataFrame,
    score: str = "pred_prob",
    label: str = "spend_90_flag",
    buckets: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half; null if a class is empty.

    Rows are first reduced to one per distinct score with its positive and negative
    counts. A distributed running sum over scores in ascending order then gives the
    negatives strictly below each score, and
    ``auc = sum(pos * (neg_below + neg / 2)) / (n_pos * n_neg)``.
    """
    positive = F.col(label) == 1
    per_score = predictions.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg")
    )
    scanned = ordered_scan(
        per_score, [F.col("_s")], rank_col=None, sums={"_cum_neg": F.col("_neg")}, buckets=buckets
    )
    pairs = F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") + F.col("_neg") / 2.0)
    totals = scanned.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        F.sum(pairs.cast("double")).alias("_pairs"),
    )
    return totals.select(
        "n_pos",
        "n_neg",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_pairs") / (F.col("n_pos").cast("double") * F.col("n_neg")),
        ).alias("auc"),
    )


def score_report(predictions: dict[str, DataFrame]) -> DataFrame:
    """Error of the spend scores and AUC of the probabilities, one row per named predictions table."""
    rows = [
        spend_mae(table).select(F.lit(name).alias("rows"), "n", "mae", purchase_auc(table).select("auc").scalar().alias("auc"))
        for name, table in predictions.items()
    ]
    return reduce(DataFrame.unionByName, rows)


def residual_breakpoints(residuals: DataFrame, n: int = 10) -> DataFrame:
    """n evenly spaced whole-number thresholds from the smallest to the largest residual.

    threshold_i = floor(lo + i * (hi - lo) / (n - 1)), the last one floor(hi), each with
    the number of predictions the segment keeps at it. One pass finds the bounds and
    builds all thresholds as one array; a second pass counts at every threshold.
    """
    lo, hi = F.col("lo"), F.col("hi")
    step = (hi - lo) / F.lit(max(n - 1, 1))
    points = residuals.agg(F.min(RESIDUAL).alias("lo"), F.max(RESIDUAL).alias("hi")).select(
        F.array(
            *[F.floor(hi if i == n - 1 else lo + F.lit(i) * step).cast("bigint") for i in range(n)]
        ).alias("t")
    )
    thresholds = points.scalar()
    counts = residuals.agg(
        *[F.count_if(F.col(RESIDUAL) <= thresholds[i]).alias(f"c{i}") for i in range(n)],
        thresholds.alias("t"),
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("point"), F.col("t")[i].alias("threshold"), F.col(f"c{i}").alias("customers")
            )
            for i in range(n)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        F.col("r.point").cast("int").alias("point"),
        F.col("r.threshold").alias("threshold"),
        F.col("r.customers").cast("bigint").alias("customers"),
    )


def residual_sweep(residuals: DataFrame, step: int = 300, buckets: int | None = None) -> DataFrame:
    """Every multiple m of ``step`` with floor(lo) <= m < floor(hi), labelled '$m', with counts.

    Each residual is mapped to the index j of the smallest mark at or above it, clipped
    to the first mark; counts per index, filled over the full grid of marks and summed
    in mark order by the distributed scan, give the customers at or below each mark.
    """
    bounds = residuals.agg(
        F.floor(F.min(RESIDUAL)).alias("flo"), F.floor(F.max(RESIDUAL)).alias("fhi")
    )
    j_lo = F.ceil(F.col("flo") / step).cast("bigint")
    j_hi = (F.ceil(F.col("fhi") / step) - 1).cast("bigint")
    grid = bounds.select(
        F.explode(
            F.when(j_lo <= j_hi, F.sequence(j_lo, j_hi)).otherwise(F.array().cast("array<bigint>"))
        ).alias("j")
    )
    lo_idx = bounds.select(j_lo).scalar()
    r = F.col(RESIDUAL)
    j = F.ceil(r / step).cast("bigint")
    j = F.when(j * step < r, j + 1).otherwise(j)
    j = F.when((j - 1) * step >= r, j - 1).otherwise(j)
    per_mark = (
        residuals.where(r.isNotNull())
        .select(F.greatest(j, lo_idx).alias("j"))
        .groupBy("j")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    filled = grid.join(per_mark, "j", "left").select(
        "j", F.coalesce(F.col("_n"), F.lit(0)).alias("_n")
    )
    scanned = ordered_scan(filled, [F.col("j")], rank_col=None, sums={"customers": F.col("_n")}, buckets=buckets)
    threshold = (F.col("j") * step).cast("bigint")
    return scanned.select(
        threshold.alias("threshold"),
        F.concat(F.lit("$"), threshold.cast("string")).alias("label"),
        F.col("customers").cast("bigint").alias("customers"),
    )


def approx_residual_quantiles(
    residuals: DataFrame,
    probabilities: Sequence[float] = (0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate residual quantiles as segment cut-points, with exact counts at each.

    The thresholds come from one sketch aggregation; the counts from one more pass.
    """
    probs = [float(p) for p in probabilities]
    cuts = residuals.agg(F.percentile_approx(RESIDUAL, probs, accuracy)).scalar()
    counts = residuals.agg(
        *[F.count_if(F.col(RESIDUAL) <= cuts[i]).alias(f"c{i}") for i in range(len(probs))]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("p"),
                cuts[i].cast("double").alias("threshold"),
                F.col(f"c{i}").cast("bigint").alias("customers"),
            )
            for i, p in enumerate(probs)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.p", "r.threshold", "r.customers")


def probability_calibration(predictions: DataFrame, bands: int = 10) -> DataFrame:
    """Predicted probability against observed buy rate in equal-width probability bands."""
    band = F.least(F.floor(F.col("pred_prob") * bands), F.lit(bands - 1)).cast("int")
    return predictions.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("pred_prob").alias("mean_prob"),
        F.avg(F.col("spend_90_flag").cast("double")).alias("buy_rate"),
        # Summed as decimals, so that the mean doesn't depend on the order of rows.
        (F.sum(F.col("spend_90_total").cast("decimal(28,2)")).cast("double") / F.count(F.lit(1))).alias("mean_spend"),
    )


def segment_overview(
    predictions: DataFrame, likely_min_prob: float = 0.5, days: int = 90, max_prob: float = 0.2
) -> DataFrame:
    """Size and value of the likely-buyer, at-risk and missed-opportunity segments.

    One aggregation pass with a conditional aggregate per segment; always three rows.
    """
    segments = {
        "likely_buyers": F.col("pred_prob") >= likely_min_prob,
        "at_risk": (F.col("recency") > -days) & (F.col("pred_prob") < max_prob),
        "missed": F.col("spend_90_total") == 0.0,
    }
    aggs = []
    for i, cond in enumerate(segments.values()):
        aggs += [
            F.count_if(cond).alias(f"n{i}"),
            F.sum(F.when(cond, F.col("pred_spend"))).alias(f"ps{i}"),
            F.sum(F.when(cond, F.col("spend_90_total"))).alias(f"as{i}"),
            F.avg(F.when(cond, F.col("pred_prob"))).alias(f"mp{i}"),
        ]
    totals = predictions.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("segment"),
                F.col(f"n{i}").cast("bigint").alias("customers"),
                F.coalesce(F.col(f"ps{i}"), F.lit(0.0)).alias("pred_spend_sum"),
                F.coalesce(F.col(f"as{i}"), F.lit(0.0)).alias("spend_90_sum"),
                F.col(f"mp{i}").alias("mean_prob"),
            )
            for i, name in enumerate(segments)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")


def forecast_segments(
    scored: DataFrame, likely_min_prob: float = 0.5, days: int = 90, max_prob: float = 0.2
) -> DataFrame:
    """Likely-buyer and at-risk segments over forward scores of whole-history features.

    ``scored`` holds one row per customer with ``recency``, ``pred_spend`` and
    ``pred_prob`` (the models applied to features anchored at the latest date), so the
    segments name who to target next rather than how well the holdout was fitted. No
    actual spend exists yet, so there is no missed-opportunity segment. One aggregation
    pass; always two rows, plus one for all scored customers as the base.
    """
    segments = {
        "likely_buyers": F.col("pred_prob") >= likely_min_prob,
        "at_risk": (F.col("recency") > -days) & (F.col("pred_prob") < max_prob),
        "all": F.lit(True),
    }
    aggs = []
    for i, cond in enumerate(segments.values()):
        aggs += [
            F.count_if(cond).alias(f"n{i}"),
            F.sum(F.when(cond, F.col("pred_spend"))).alias(f"ps{i}"),
            F.avg(F.when(cond, F.col("pred_prob"))).alias(f"mp{i}"),
            F.sum(F.when(cond, F.col("price_sum"))).alias(f"hs{i}"),
        ]
    totals = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("segment"),
                F.col(f"n{i}").cast("bigint").alias("customers"),
                F.coalesce(F.col(f"ps{i}"), F.lit(0.0)).cast("double").alias("pred_spend_sum"),
                F.col(f"mp{i}").cast("double").alias("mean_prob"),
                F.coalesce(F.col(f"hs{i}"), F.lit(0.0)).cast("double").alias("history_spend_sum"),
            )
            for i, name in enumerate(segments)
        ]
    )
    return totals.select(F.explode(rows).alias("r")).select("r.*")
