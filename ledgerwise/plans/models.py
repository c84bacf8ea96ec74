"""Boosted-tree spend and purchase models, with cross-validated tuning.

The spend model fits squared error on ``spend_90_total``, the purchase model logistic loss on
``spend_90_flag``; its score is the probability of a purchase. Another ``horizon`` trains on
the targets of that many days. Both are second-order ensembles of 100 trees of depth 3 by
default (see ``boosting``). A saved model scores any table with the four features.

Tuning fits every learning rate on all but one fold and scores the fold left out: mean
absolute error for spend (lower is better), exact ROC AUC for purchase (higher is better).
All these fits, and one per rate on all rows, grow in the same passes over the data, so the
winner needs no further training. Ties go to the smaller rate. Folds are contiguous and
training is free of chance, so reruns give the same models. Scores are in sample: the tuned
model scores the rows it was trained on.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerwise.functions.sorted_tables import SortedTable
from ledgerwise.operators.folds import kfold_assign, stratified_kfold_assign
from ledgerwise.plans.boosting import BoostedTrees, TreeSettings, fit_together
from ledgerwise.plans.workspace import stored
from ledgerwise.schemas import FEATURES, feature_table_columns, target_columns

RATES = (0.01, 0.1, 0.3, 0.5)
ALL_ROWS = -1
"""Stands for the held-out fold where a model is fitted on all rows."""


def score_spend(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """``rows`` with ``pred_spend`` added; only the four features are read."""
    return model.transform(rows, "pred_spend")


def score_purchase(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """``rows`` with ``pred_prob``, the probability of a purchase, added."""
    return model.transform(rows, "pred_prob")


def predictions_table(
    features: DataFrame, spend: BoostedTrees, purchase: BoostedTrees, horizon: int = 90
) -> DataFrame:
    """Both scores attached to the feature rows: pred_spend, pred_prob, then the features.

    Two map-only steps; no row is added or lost and no join is needed.
    """
    scored = score_purchase(purchase, score_spend(spend, features))
    return scored.select("pred_spend", "pred_prob", *feature_table_columns(horizon))


def _label(name: str, horizon: int) -> str:
    return target_columns(horizon)[0 if name == "spend" else 1]


def _fit(name: str, features: DataFrame, rate: float, settings: TreeSettings) -> BoostedTrees:
    rows = features.withColumn("fold", F.lit(0))
    return fit_together(rows, _label(name, 90), [(rate, ALL_ROWS)], name == "purchase", settings, stored)[0]


def fit_spend(features: DataFrame, rate: float = 0.1, settings: TreeSettings = TreeSettings()) -> BoostedTrees:
    """Fit the spend model on ``features`` and return it."""
    return _fit("spend", features, rate, settings)


def fit_purchase(features: DataFrame, rate: float = 0.1, settings: TreeSettings = TreeSettings()) -> BoostedTrees:
    """Fit the purchase model on ``features`` and return it."""
    return _fit("purchase", features, rate, settings)


FOLD_SCORES = StructType(
    [
        StructField("model", StringType()),
        StructField("learning_rate", DoubleType()),
        StructField("fold", IntegerType()),
        StructField("n_test", LongType()),
        StructField("metric", StringType()),
        StructField("score", DoubleType()),
    ]
)

SEARCH_SUMMARY = StructType(
    [
        StructField("learning_rate", DoubleType()),
        StructField("mean_score", DoubleType()),
        StructField("std_score", DoubleType()),
        StructField("is_best", BooleanType()),
    ]
)


@dataclass
class TunedModel:
    """Outcome of a grid search: the winner, its rate and every fold score."""

    name: str
    model: BoostedTrees
    best_rate: float
    summary: DataFrame
    fold_scores: DataFrame


def with_folds(name: str, features: DataFrame | SortedTable, k: int, horizon: int = 90) -> DataFrame:
    """Feature rows with the fold that holds each out: contiguous, and stratified for purchases."""
    if name == "spend":
        folds = kfold_assign(features, k)
    else:
        folds = stratified_kfold_assign(features, target_columns(horizon)[1], k)
    rows = features.rows if isinstance(features, SortedTable) else features
    return rows.join(folds.select("customer_id", "fold"), "customer_id")


def _held_out(data: DataFrame, label: str, by_fold: dict[int, list[BoostedTrees]]) -> DataFrame:
    """fold, rate number, score and label of every row, scored by the models that never saw it."""
    names = [f"rate_{i}" for i in range(len(next(iter(by_fold.values()))))]

    def predict(x: pd.DataFrame) -> pd.DataFrame:
        fold, values = x["fold"].to_numpy(), x[FEATURES].to_numpy(dtype=float)
        scores = np.zeros((len(x), len(names)))
        for own in np.unique(fold):
            rows = fold == own
            scores[rows] = np.stack([m.predictions(values[rows]) for m in by_fold[own]], axis=1)
        return pd.DataFrame(scores, columns=names)

    scores = F.pandas_udf(predict, ", ".join(f"{name} double" for name in names))(F.struct(*FEATURES, "fold"))
    scored = data.select("fold", F.col(label).cast("double").alias("label"), scores.alias("of"))
    return scored.select("fold", "label", F.posexplode(F.array(*[F.col(f"of.{name}") for name in names])).alias("rate", "score"))


def mean_errors(scored: DataFrame) -> DataFrame:
    """Mean absolute error per fold and rate."""
    return scored.groupBy("fold", "rate").agg(F.avg(F.abs(F.col("label") - F.col("score"))).alias("value"))


def exact_aucs(scored: DataFrame) -> DataFrame:
    """Exact area under the ROC curve per fold and rate, ties counting half; 0.5 if a class is absent.

    Rows are first counted per distinct score. Trees give few of those, so the running sums
    are short however many customers there are.
    """
    counts = scored.groupBy("fold", "rate", "score").agg(
        F.count_if(F.col("label") > 0).alias("buyers"), F.count_if(F.col("label") <= 0).alias("others")
    )
    above = Window.partitionBy("fold", "rate").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("buyers").over(above), F.lit(0)) + F.col("buyers") / 2
    pairs = F.sum("buyers") * F.sum("others")
    return (
        counts.withColumn("won", F.col("others") * ahead)
        .groupBy("fold", "rate")
        .agg(F.when(pairs > 0, F.sum("won") / pairs).otherwise(0.5).alias("value"))
    )


def _search(
    name: str, features: DataFrame, rates, k: int, settings: TreeSettings, horizon: int = 90
) -> TunedModel:
    """Score all rates on all folds and keep the winner. ``features`` may already have its folds."""
    spark: SparkSession = features.sparkSession
    data = features if "fold" in features.columns else stored(with_folds(name, features, k, horizon), "folds")
    label, rates = _label(name, horizon), [float(r) for r in rates]
    sizes = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < k:
        raise ValueError(f"{name} tuning needs at least one row in each of {k} folds")
    fits = [(rate, fold) for rate in rates for fold in (*range(k), ALL_ROWS)]
    models = dict(zip(fits, fit_together(data, label, fits, name == "purchase", settings, stored), strict=True))

    scored = _held_out(data, label, {fold: [models[rate, fold] for rate in rates] for fold in range(k)})
    values = (mean_errors if name == "spend" else exact_aucs)(scored).collect()
    results = {(rates[r["rate"]], r["fold"]): r["value"] for r in values}
    means = {r: sum(results[r, f] for f in range(k)) / k for r in rates}
    stds = {r: math.sqrt(sum((results[r, f] - means[r]) ** 2 for f in range(k)) / k) for r in rates}
    sign = 1 if name == "spend" else -1
    best = min(means, key=lambda r: (sign * means[r], r))
    summary = spark.createDataFrame([(r, means[r], stds[r], r == best) for r in sorted(means)], SEARCH_SUMMARY)
    metric = "mae" if name == "spend" else "auc"
    fold_scores = spark.createDataFrame(
        [(name, r, f, int(sizes[f]), metric, results[r, f]) for r in rates for f in range(k)], FOLD_SCORES
    )
    return TunedModel(name, models[best, ALL_ROWS], best, summary, fold_scores)


def tune_spend_model(
    features: DataFrame, rates=RATES, k: int = 5, settings: TreeSettings = TreeSettings(), horizon: int = 90
) -> TunedModel:
    """Grid search of the spend model's learning rate by k-fold mean absolute error."""
    return _search("spend", features, rates, k, settings, horizon)


def tune_purchase_model(
    features: DataFrame, rates=RATES, k: int = 5, settings: TreeSettings = TreeSettings(), horizon: int = 90
) -> TunedModel:
    """Grid search of the purchase model's learning rate by stratified k-fold AUC."""
    return _search("purchase", features, rates, k, settings, horizon)


def feature_importance(spark: SparkSession, model_path: str, model_name: str) -> DataFrame:
    """Gain importance of a saved model: mean loss reduction per split and share of total.

    ``value`` is the mean gain of the splits on a feature, not normalised; ``share`` is the
    feature's total over the model's total. Features never split on are absent.
    """
    names = F.element_at(F.array(*[F.lit(c) for c in FEATURES]), F.col("feature") + 1)
    per_feature = (
        spark.read.parquet(model_path)
        .where("tree >= 0 and feature >= 0")
        .groupBy(names.alias("feature"))
        .agg(F.avg("gain").alias("value"), F.sum("gain").alias("_total"))
    )
    whole = Window.partitionBy()
    ranked = Window.orderBy(F.col("value").desc(), F.col("feature"))
    # At most four rows, one per feature, so the global windows here are bounded.
    return per_feature.select(
        F.lit(model_name).alias("model"),
        "feature",
        "value",
        (F.col("_total") / F.sum("_total").over(whole)).alias("share"),
        F.row_number().over(ranked).cast("bigint").alias("rank"),
    )


def score_explanations(rows: DataFrame, model: BoostedTrees, name: str) -> DataFrame:
    """How far each feature raises or lowers every customer's score: model, customer_id, score, base and effects.

    The score is the predicted spend, or the log-odds of a purchase. ``base`` is the score
    with no feature known; the effects are Shapley values and make up the rest.
    """
    columns = ["score", "base", *[f"{f}_effect" for f in FEATURES]]

    def explain(x: pd.DataFrame) -> pd.DataFrame:
        values = x.to_numpy(dtype=float)
        return pd.DataFrame(np.column_stack([model.scores(values), model.effects(values)]), columns=columns)

    parts = F.pandas_udf(explain, ", ".join(f"{c} double" for c in columns))(F.struct(*FEATURES))
    return rows.select(F.lit(name).alias("model"), "customer_id", parts.alias("of")).select("model", "customer_id", "of.*")
