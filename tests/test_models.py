"""Boosted-tree models on a planted-signal feature table."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import segments
from ledgerwise.plans import boosting
from ledgerwise.plans import models as M
from ledgerwise.plans.boosting import fit_together
from ledgerwise.plans.storage import ModelStore
from ledgerwise.plans.workspace import stored
from ledgerwise.schemas import FEATURES

TEN_TREES = M.TreeSettings(trees=10)


@pytest.fixture(scope="module")
def planted(spark):
    ids = spark.range(1, 2001).withColumnRenamed("id", "customer_id")
    df = ids.select(
        "customer_id",
        (-((F.col("customer_id") * 37) % 365)).alias("recency"),
        (1 + F.col("customer_id") % 10).alias("frequency"),
        (10 + (F.col("customer_id") * 13) % 41).cast("double").alias("price_mean"),
    )
    df = df.withColumn("price_sum", F.col("frequency") * F.col("price_mean"))
    df = df.withColumn("spend_90_flag", (F.col("recency") > -120).cast("int"))
    df = df.withColumn("spend_90_total", (F.col("spend_90_flag") * 5 * F.col("frequency")).cast("double"))
    return df.select("customer_id", "recency", "frequency", "price_sum", "price_mean", "spend_90_total", "spend_90_flag").cache()


def test_planted_signal_is_learned(spark, planted, scratch):
    train = planted.where("customer_id <= 1600")
    test = planted.where("customer_id > 1600")
    # Every tree is shrunk by the rate, the first one too, so ten trees need a high one.
    spend = M.fit_spend(train, 0.3, TEN_TREES)
    purchase = M.fit_purchase(train, 0.3, TEN_TREES)
    scored = M.predictions_table(test, spend, purchase)
    assert scored.count() == 400
    auc = segments.purchase_auc(scored).first().auc
    mae = segments.spend_mae(scored).first().mae
    assert auc > 0.95 and mae < 3
    assert scored.where("pred_prob < 0 or pred_prob > 1").count() == 0

    store = ModelStore(f"{scratch}/models")
    store.save("spend", spend)
    store.save("purchase", purchase)
    for name in ("spend", "purchase"):
        imp = M.feature_importance(spark, store.path(name), name).orderBy("rank").collect()
        assert imp[0].feature == "recency"
        assert sum(r.share for r in imp) == pytest.approx(1.0)
    again = M.predictions_table(
        test.drop("spend_90_total", "spend_90_flag").withColumn("spend_90_total", F.lit(0.0)).withColumn("spend_90_flag", F.lit(0)),
        store.load("spend"),
        store.load("purchase"),
    )
    before = {r.customer_id: (r.pred_spend, r.pred_prob) for r in scored.collect()}
    after = {r.customer_id: (r.pred_spend, r.pred_prob) for r in again.collect()}
    assert before == after


def table(spark, rows):
    columns = "customer_id long, recency long, frequency long, price_sum double, price_mean double, spend_90_total double, spend_90_flag int"
    return spark.createDataFrame(rows, columns)


def test_one_split_by_hand(spark):
    """Two recent customers spend 10 and 20, two others nothing; all scores start at 0.5."""
    rows = table(spark, [(1, -1, 1, 5.0, 5.0, 10.0, 1), (2, -2, 1, 5.0, 5.0, 20.0, 1), (3, -90, 1, 5.0, 5.0, 0.0, 0), (4, -91, 1, 5.0, 5.0, 0.0, 0)])
    stump = M.TreeSettings(trees=1, depth=1)
    spend = M.fit_spend(rows, 0.5, stump)
    got = {r.customer_id: r.pred_spend for r in M.score_spend(spend, rows).collect()}
    # Gradients are 0.5 - label, curvatures 1, the penalty 1: leaves of 29 / 3 and -1 / 3, halved by the rate.
    assert got == pytest.approx({1: 0.5 + 29 / 6, 2: 0.5 + 29 / 6, 3: 0.5 - 1 / 6, 4: 0.5 - 1 / 6})
    assert spend.gain[0, 0] == pytest.approx(29**2 / 3 + 1 / 3 - 28**2 / 5)

    mild = M.TreeSettings(trees=1, depth=1, least_weight=0.1)
    odds = M.score_purchase(M.fit_purchase(rows, 0.5, mild), rows).where("customer_id = 1").first().pred_prob
    # Gradients are -0.5, curvatures 0.25: a leaf of 1 / 1.5, halved.
    assert odds == pytest.approx(1 / (1 + math.exp(-1 / 3)))


def boosted(x, y, trees, rate, logistic):
    """Scores of depth-2 trees grown row by row, with every value as a possible threshold."""
    score = np.full(len(y), 0.0 if logistic else 0.5)

    def grow(rows, depth):
        p = 1 / (1 + np.exp(-score)) if logistic else score
        g, h = (p - y), (p * (1 - p) if logistic else np.ones(len(y)))
        worth = lambda part: g[part].sum() ** 2 / (h[part].sum() + 1)
        best = (1e-7, None)
        for f in range(x.shape[1]) if depth else ():
            for edge in np.unique(x[rows, f]):
                left, right = rows[x[rows, f] <= edge], rows[x[rows, f] > edge]
                if min(h[left].sum(), h[right].sum()) >= 1:
                    gain = worth(left) + worth(right) - worth(rows)
                    best = max(best, (gain, (left, right)), key=lambda b: round(b[0], 9))
        if best[1]:
            return [leaf for side in best[1] for leaf in grow(side, depth - 1)]
        return [(rows, -g[rows].sum() / (h[rows].sum() + 1) * rate)]

    for _ in range(trees):
        for rows, value in grow(np.arange(len(y)), 2):
            score[rows] += value
    return 1 / (1 + np.exp(-score)) if logistic else score


@pytest.mark.parametrize("logistic", [False, True])
def test_fits_grown_together_equal_single_ones(spark, logistic):
    rng = np.random.default_rng(1)
    x = np.stack([-rng.integers(0, 40, 60), rng.integers(1, 9, 60), rng.integers(1, 50, 60), rng.integers(1, 20, 60)], axis=1)
    y = (x[:, 0] > -15) * 1.0 if logistic else rng.integers(0, 90, 60).astype(float)
    rows = table(spark, [(i, *map(int, a[:2]), *map(float, a[2:]), float(b), int(b > 0)) for i, (a, b) in enumerate(zip(x, y))])
    rows = rows.withColumn("fold", (F.col("customer_id") % 3).cast("int"))
    label = "spend_90_flag" if logistic else "spend_90_total"
    fits = [(0.3, -1), (0.5, 0), (0.1, 2)]
    models = fit_together(rows, label, fits, logistic, M.TreeSettings(trees=12, depth=2), stored)
    for (rate, held), model in zip(fits, models, strict=True):
        used = np.arange(60) % 3 != held
        assert model.predictions(x[used].astype(float)) == pytest.approx(boosted(x[used], y[used], 12, rate, logistic), abs=1e-6)


def test_effects_add_up_to_the_score(spark, planted):
    spend = M.fit_spend(planted, 0.3, TEN_TREES)
    rows = M.score_explanations(planted.where("customer_id <= 200"), spend, "spend").collect()
    effects = ["recency_effect", "frequency_effect", "price_sum_effect", "price_mean_effect"]
    assert len({r.base for r in rows}) == 1
    for r in rows:
        assert r.base + sum(r[e] for e in effects) == pytest.approx(r.score)
    # With one split, its feature explains everything.
    stump = M.fit_spend(planted, 0.3, M.TreeSettings(trees=1, depth=1))
    first = M.score_explanations(planted, stump, "spend").first()
    assert first.recency_effect == pytest.approx(first.score - first.base)
    assert [first[e] for e in effects[1:]] == [0, 0, 0]


def test_tuning_mechanics_on_a_small_grid(spark, planted):
    tuned = M.tune_purchase_model(planted, rates=(0.1, 0.5), k=3, settings=M.TreeSettings(trees=3))
    summary = tuned.summary.collect()
    assert sum(r.is_best for r in summary) == 1
    best = [r for r in summary if r.is_best][0]
    assert best.mean_score == max(r.mean_score for r in summary)
    folds = tuned.fold_scores.collect()
    assert len(folds) == 6 and sum(r.n_test for r in folds if r.learning_rate == 0.1) == 2000
    for r in summary:
        scores = [f.score for f in folds if f.learning_rate == r.learning_rate]
        assert r.mean_score == pytest.approx(sum(scores) / len(scores))


def test_held_out_folds_and_tasks_add_no_cells(spark, monkeypatch):
    """Customers with equal features are one cell, whatever folds they are in."""
    monkeypatch.setattr(boosting, "CELLS_PER_TASK", 2)
    rows = table(spark, [(i, -(i % 10), 1 + i % 5, 5.0, 5.0, float(i % 10), int(i % 10 > 4)) for i in range(90)])
    rows = rows.withColumn("fold", F.floor(F.col("customer_id") / 30).cast("int"))
    kept = []

    def counted(cells):
        kept.append(stored(cells))
        return kept[-1]

    few = M.TreeSettings(trees=3, depth=2)
    models = fit_together(rows, "spend_90_total", [(0.5, 0), (0.5, 1), (0.5, -1)], False, few, counted)
    assert [cells.count() for cells in kept] == [10, 10]
    x = np.array([[-(i % 10), 1 + i % 5, 5.0, 5.0] for i in range(10)])
    # The folds hold the same customers, and the penalty counts for less where there are more.
    assert models[0].predictions(x) == pytest.approx(models[1].predictions(x))
    assert models[2].predictions(x) == pytest.approx(boosted(np.tile(x, (9, 1)), np.tile(np.arange(10.0), 9), 3, 0.5, False)[:10])


def test_explaining_follows_no_branches_row_by_row(spark, planted, monkeypatch):
    """The work per tree depends on its thresholds: after the first rows, more of them are only looked up."""
    model = M.fit_spend(planted, 0.3, TEN_TREES)
    x = planted.select(*FEATURES).toPandas().to_numpy(dtype=float)
    x = np.vstack([x, np.stack([model.threshold[0, :4]] * 4, axis=1), np.full((1, 4), np.nan)])
    followed = np.full(len(x), model.start)
    for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
        for i, row in enumerate(x):
            node = 0
            while node < len(feature) // 2:
                node = 2 * node + 1 + int(feature[node] >= 0 and row[feature[node]] > threshold[node])
            followed[i] += value[node]
    assert model.scores(x) == pytest.approx(followed)
    assert model.effects(x).sum(axis=1) == pytest.approx(followed)
    selected = []
    where = np.where
    monkeypatch.setattr(np, "where", lambda *args: selected.append(1) or where(*args))
    model.effects(x)
    assert len(selected) <= len(FEATURES)
