"""Second-order boosted trees, many of them grown in the same passes over the data.

Features are cut into a fixed number of bins, so a tree can't tell customers apart whose
features fall into the same bins. One aggregation therefore reduces the training rows to
*cells*: per combination of bins, how many rows there are and what their labels add up to.
That loses nothing a tree could use, and the number of cells has a bound that no amount of
data exceeds.

All requested fits (learning rates, held-out folds) then grow together. Each level of their
trees takes one Spark job over the cells, which adds up gradients and curvatures per fit,
node, feature and bin. The sums of a fit meet in one task, which picks its splits; only these
reach the driver, so what it receives depends on the settings alone. A search over 4 rates and 5 folds is thus 300 short jobs for 100 trees of
depth 3, however many customers there are.

A leaf's value is -G / (H + penalty) for the sums G and H of gradients and curvatures in it,
times the learning rate, in every tree including the first.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations
from math import factorial, prod

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.schemas import FEATURES

EDGE_SAMPLE = 200_000
"""Customers whose features place the bin edges, chosen by a hash of their id; fewer are all taken."""

CELLS_PER_TASK = 10_000

MOST_TASKS = 96
"""Files the cells are spread over at most: each task adds sums of a fixed size to every pass."""

LONGEST_CHAIN = 10
"""Trees after which scores are computed from the stored cells again, not from the scores before."""

KNOWN = [frozenset(s) for size in range(len(FEATURES) + 1) for s in combinations(range(len(FEATURES)), size)]
"""Every set of features, by number, that a score may be based on."""

NODES = "tree int, node int, feature int, threshold double, gain double, rows double, value double"


@dataclass(frozen=True)
class TreeSettings:
    """Shape of the ensembles, penalty on leaf values, least curvature of a leaf, and starting score."""

    trees: int = 100
    depth: int = 3
    bins: int = 64
    penalty: float = 1.0
    least_weight: float = 1.0
    start: float = 0.5


@dataclass
class Forest:
    """Several ensembles as arrays: fits x trees x nodes, the leaves being the last nodes of a tree.

    ``cut`` is the last bin that goes left. A node that isn't split has feature -1 and sends
    everything left.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls, fits: int, settings: TreeSettings) -> Forest:
        shape = fits, settings.trees, 2 ** (settings.depth + 1) - 1
        return cls(np.full(shape, -1), *(np.zeros(shape, kind) for kind in (np.uint16, float, float, float)))

    def trees(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.feature[:, first:last], self.cut[:, first:last], self.value[:, first:last]


def _places(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, levels: int) -> np.ndarray:
    """Where each row ends up in one tree of each fit, counted from the left of the level: fits x rows.

    ``x`` is features x rows. Its values are compared a node at a time, which suits shallow trees.
    """
    place = np.zeros((len(feature), x.shape[1]), dtype=np.min_scalar_type(2**levels))
    for level in range(levels):
        right = np.zeros(place.shape, dtype=bool)
        for node in range(2**level):
            by, at = feature[:, 2**level - 1 + node], cut[:, 2**level - 1 + node, None]
            right |= (x[np.maximum(by, 0)] > at) & (by >= 0)[:, None] & (place == node)
        place = 2 * place + right
    return place


def _sums(x: np.ndarray, feature: np.ndarray, cut: np.ndarray, value: np.ndarray) -> np.ndarray:
    """What all given trees add up to: fits x rows."""
    levels = (feature.shape[2] + 1).bit_length() - 2
    total = np.zeros((len(feature), x.shape[1]))
    for tree in range(feature.shape[1]):
        place = _places(x, feature[:, tree], cut[:, tree], levels)
        for own, leaves, at in zip(total, value[:, tree, 2**levels - 1 :], place, strict=True):
            own += leaves[at]
    return total


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of cells as one pickled tuple of arrays: bins, and n and label by fold."""
    for batch in batches:
        bins = np.stack([batch.column(f).to_numpy() for f in FEATURES])
        by_fold = [batch.column(c).flatten().to_numpy().reshape(batch.num_rows, -1).T for c in ("n", "label")]
        block = bins.astype(np.uint16), *map(np.ascontiguousarray, by_fold)
        yield pa.RecordBatch.from_pydict({"block": pa.array([pickle.dumps(block)], pa.binary())})


def _bin_edges(rows: DataFrame, bins: int) -> list[list[float]]:
    """Per feature, values that split the rows into about equal parts."""
    thinning = max(1, rows.count() // EDGE_SAMPLE)
    sample = rows.where(F.pmod(F.xxhash64("customer_id"), F.lit(thinning)) == 0)
    at = [i / bins for i in range(1, bins)]
    found = sample.agg(*[F.percentile_approx(F.col(f).cast("double"), at, 10 * EDGE_SAMPLE).alias(f) for f in FEATURES])
    return [sorted(set(edges or [])) for edges in found.first()]


def _cells(rows: DataFrame, label: str, edges: list[list[float]], folds: Sequence[int]) -> DataFrame:
    """Rows and label sum of every combination of feature bins.

    Both are arrays with one number for each of ``folds`` and a last one for all other rows.
    """

    def bin_of(name: str, own: list[float]) -> Column:
        return F.size(F.filter(F.lit(own).cast("array<double>"), lambda edge: edge < F.col(name))).alias(name)

    binned = rows.select(*[bin_of(f, own) for f, own in zip(FEATURES, edges, strict=True)], "fold", F.col(label).alias("label"))
    parts = [F.col("fold") == fold for fold in folds]
    parts.append(~F.coalesce(F.col("fold").isin(list(folds)), F.lit(False)))
    labels = [F.coalesce(F.sum(F.when(part, F.col("label").cast("double"))), F.lit(0.0)) for part in parts]
    return binned.groupBy(*FEATURES).agg(
        F.array(*[F.count_if(part).cast("double") for part in parts]).alias("n"), F.array(*labels).alias("label")
    )


def _best_splits(sums: np.ndarray, settings: TreeSettings) -> dict[str, np.ndarray]:
    """The split of every fit and node with the largest gain, from sums of shape (3, features, fits, nodes, bins)."""
    left = sums.cumsum(axis=-1)
    whole = left[..., -1:]
    right = whole - left

    def worth(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + settings.penalty)

    gain = worth(left) + worth(right) - worth(whole)
    gain[(left[1] < settings.least_weight) | (right[1] < settings.least_weight)] = 0
    features, fits, nodes, bins = gain.shape
    by_node = gain.transpose(1, 2, 0, 3).reshape(fits, nodes, features * bins)
    best = by_node.argmax(axis=-1)
    most = np.take_along_axis(by_node, best[..., None], -1)[..., 0]
    is_split = most > 1e-9 * (1 + worth(whole)[0, :, :, 0])
    feature, cut = np.where(is_split, best // bins, 0), np.where(is_split, best % bins, bins - 1)
    at = np.ogrid[:fits, :nodes]
    sides = np.stack([part[:, feature, at[0], at[1], cut] for part in (left, right)], axis=-1)
    return {
        "feature": np.where(is_split, feature, -1),
        "cut": cut,
        "gain": np.where(is_split, most, 0.0),
        "value": -sides[0] / (sides[1] + settings.penalty),
        "rows": sides[2],
    }


def grow(
    cells: DataFrame, folds: Sequence[int], held_out: Sequence[int], rates: Sequence[float], logistic: bool, settings: TreeSettings
) -> Forest:
    """Grow one ensemble for each pair of ``held_out`` and ``rates``, all at once.

    A fit leaves out the rows of its held-out fold, one of the ``folds`` that ``cells`` tells
    apart; -1 leaves out none.
    """
    forest = Forest.empty(len(rates), settings)
    shrink = np.array(rates)
    counted = np.array([[fold != held for fold in (*folds, None)] for held in held_out], dtype=float)
    start = 0.0 if logistic else settings.start
    bins = settings.bins

    # Training reads the same cells hundreds of times. As arrays in an RDD they are ready for
    # that, which takes a third of the time that a DataFrame needs for each pass.
    blocks = cells.mapInArrow(_packed, "block binary").rdd.map(lambda row: (pickle.loads(row["block"]), start))

    def scored(before: RDD, first: int, last: int) -> RDD:
        """The cells with the given trees added to their scores."""
        newer = forest.trees(first, last)
        return before.map(lambda part: (part[0], part[1] + _sums(part[0][0], *newer))).persist(StorageLevel.MEMORY_AND_DISK)

    def level_splits(current: RDD, tree: int, level: int) -> dict[str, np.ndarray]:
        """The best splits of all fits for one level of a tree."""
        feature, cut, _ = forest.trees(tree, tree + 1)
        nodes = 2**level

        def add_up(task: int, parts: Iterator[tuple]) -> Iterator[tuple]:
            total = np.zeros((len(counted), 3, len(FEATURES), nodes * bins))
            for (x, n, label), score in parts:
                place = _places(x, feature[:, 0], cut[:, 0], level).astype(np.intp) * bins
                for fit, own in enumerate(counted):
                    used = own @ n
                    expected = 1 / (1 + np.exp(-score[fit])) if logistic else score[fit]
                    gradient = used * expected - own @ label
                    weights = (gradient, used * expected * (1 - expected), used) if logistic else (gradient, used)
                    for k in range(len(FEATURES)):
                        at = place[fit] + x[k]
                        for kind, weight in enumerate(weights):
                            total[fit, kind, k] += np.bincount(at, weight, minlength=nodes * bins)
            if not logistic:
                total[:, 2] = total[:, 1]
            for fit, sums in enumerate(total):
                yield fit, (task, sums)

        def best(parts: Iterator[tuple]) -> dict[str, np.ndarray]:
            # Always in the same order, so that rounding doesn't change from run to run.
            sums = sum(own for _, own in sorted(parts, key=lambda part: part[0]))
            return _best_splits(sums.reshape(3, len(FEATURES), 1, nodes, bins), settings)

        tasks = min(len(counted), current.getNumPartitions())
        found = current.mapPartitionsWithIndex(add_up).groupByKey(tasks).mapValues(best).collectAsMap()
        return {name: np.concatenate([found[fit][name] for fit in range(len(counted))]) for name in found[0]}

    current = None
    for tree in range(settings.trees):
        before = current
        # Each step reads the scores of the step before. Every few trees the chain is cut, so that
        # a lost executor costs a few steps at most.
        current = scored(before, tree - 1, tree) if tree % LONGEST_CHAIN else scored(blocks, 0, tree)
        for level in range(settings.depth):
            found = level_splits(current, tree, level)
            own = slice(2**level - 1, 2 ** (level + 1) - 1)
            below = slice(2 ** (level + 1) - 1, 2 ** (level + 2) - 1)
            for name in ("feature", "cut", "gain"):
                getattr(forest, name)[:, tree, own] = found[name]
            forest.rows[:, tree, below] = found["rows"].reshape(len(rates), -1)
            if level == 0:
                forest.rows[:, tree, 0] = found["rows"][:, 0].sum(axis=-1)
            if level == settings.depth - 1:
                forest.value[:, tree, below] = found["value"].reshape(len(rates), -1) * shrink[:, None]
        if before is not None:
            before.unpersist()
    if current is not None:
        current.unpersist()
    return forest


@dataclass
class BoostedTrees:
    """One fitted ensemble that scores any table with the four features."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray
    start: float
    logistic: bool

    @classmethod
    def of(cls, forest: Forest, fit: int, edges: list[list[float]], logistic: bool, start: float) -> BoostedTrees:
        feature, cut = forest.feature[fit], forest.cut[fit]
        threshold = np.full(feature.shape, np.inf)
        for k, own in enumerate(edges):
            by = feature == k
            threshold[by] = np.array([*own, np.inf])[cut[by]]
        return cls(feature, threshold, forest.gain[fit], forest.rows[fit], forest.value[fit], 0.0 if logistic else start, logistic)

    @cached_property
    def _grid(self) -> tuple[list[np.ndarray], list[list[tuple[int, np.ndarray]]], list[np.ndarray]]:
        """What scoring looks up instead of following branches row by row.

        A tree can't tell apart rows that lie between the same of its thresholds: in the same of
        its cells, at most 54 for depth 3. The parts are the thresholds of each feature in order; what each
        feature adds to the number of a row's cell in each tree, by the row's place among them; and
        for each tree one row of every cell, as features x cells.
        """
        numbers = range(len(FEATURES))
        marks = [np.unique(self.threshold[self.feature == k]) for k in numbers]
        adds, examples = [], []
        for feature, threshold in zip(self.feature, self.threshold, strict=True):
            own = [np.unique(threshold[feature == k]) for k in numbers]
            sizes = [len(edges) + 1 for edges in own]
            parts = [(k, prod(sizes[:k]) * np.searchsorted(own[k], np.append(marks[k], np.inf))) for k in numbers if len(own[k])]
            at = np.unravel_index(np.arange(prod(sizes)), sizes, order="F")
            adds.append(parts)
            examples.append(np.stack([np.append(edges, np.inf)[i] for edges, i in zip(own, at, strict=True)]))
        return marks, adds, examples

    def _look_up(self, x: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """The sum over all trees of what ``tables`` hold for the cell of each row."""
        marks, adds, _ = self._grid
        # A missing value is never above a threshold.
        places = [np.searchsorted(own, np.where(np.isnan(v), -np.inf, v)) for own, v in zip(marks, x.T, strict=True)]
        total = np.zeros((len(x), *tables[0].shape[1:]))
        for parts, table in zip(adds, tables, strict=True):
            total += table[sum(part[places[k]] for k, part in parts)]
        return total

    @cached_property
    def _leaves(self) -> list[np.ndarray]:
        """Per tree the leaf value of each cell."""
        trees = zip(self._grid[2], self.feature, self.threshold, self.value, strict=True)
        return [_sums(x, *(part[None, None] for part in tree))[0] for x, *tree in trees]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Predicted spend, or the log-odds of a purchase, of rows with the four features."""
        return self.start + self._look_up(x, self._leaves)

    def predictions(self, x: np.ndarray) -> np.ndarray:
        """Predicted spend, or the probability of a purchase."""
        score = self.scores(x)
        return 1 / (1 + np.exp(-score)) if self.logistic else score

    def transform(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` with the prediction added; the four features are read and nothing else."""
        predict = F.pandas_udf(lambda x: pd.Series(self.predictions(x.to_numpy(dtype=float))), "double")
        return rows.withColumn(name, predict(F.struct(*[F.col(f).cast("double") for f in FEATURES])))

    @cached_property
    def _partial_leaves(self) -> list[np.ndarray]:
        """Per tree and cell what the tree adds to a score that is based on each set of ``KNOWN`` features.

        Where a split's feature isn't known, both branches count, weighted by their training rows.
        """
        inner = self.feature.shape[1] // 2
        tables = []
        for x, feature, threshold, rows, value in zip(
            self._grid[2], self.feature, self.threshold, self.rows, self.value, strict=True
        ):
            used = frozenset(int(f) for f in feature if f >= 0)
            reached: dict[frozenset, np.ndarray] = {}
            for own in {s & used for s in KNOWN}:
                below = {node: np.full(x.shape[1], value[node]) for node in range(inner, len(feature))}
                for node in reversed(range(inner)):
                    left, right = below[2 * node + 1], below[2 * node + 2]
                    if feature[node] < 0:
                        below[node] = left
                    elif feature[node] in own:
                        below[node] = np.where(x[feature[node]] > threshold[node], right, left)
                    else:
                        share = rows[2 * node + 1] / max(rows[2 * node + 1] + rows[2 * node + 2], 1)
                        below[node] = share * left + (1 - share) * right
                reached[own] = below[0]
            tables.append(np.stack([reached[s & used] for s in KNOWN], axis=1))
        return tables

    def effects(self, x: np.ndarray) -> np.ndarray:
        """Per row the score with no feature known, then what each feature adds: its Shapley value."""
        score = dict(zip(KNOWN, (self.start + self._look_up(x, self._partial_leaves)).T, strict=True))
        effects = np.zeros((len(x), 1 + len(FEATURES)))
        effects[:, 0] = score[frozenset()]
        orders = factorial(len(FEATURES))
        for s in KNOWN:
            for k in set(range(len(FEATURES))) - s:
                share = factorial(len(s)) * factorial(len(FEATURES) - len(s) - 1) / orders
                effects[:, 1 + k] += share * (score[s | {k}] - score[s])
        return effects

    def save(self, path: str) -> None:
        """Write the nodes as a small table, replacing an earlier model."""
        spark = SparkSession.active()
        rows = [
            (tree, node, *(float(part[tree, node]) for part in (self.threshold, self.gain, self.rows, self.value)))
            for tree, node in np.ndindex(self.feature.shape)
        ]
        rows = [(t, n, int(self.feature[t, n]), *rest) for t, n, *rest in rows]
        rows.append((-1, int(self.logistic), -1, 0.0, 0.0, 0.0, self.start))
        spark.createDataFrame(rows, NODES).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, path: str) -> BoostedTrees:
        table = SparkSession.active().read.parquet(path).orderBy("tree", "node").toPandas()
        head, nodes = table.iloc[0], table.iloc[1:]
        shape = int(nodes["tree"].max()) + 1, -1
        parts = [nodes[c].to_numpy().reshape(shape) for c in ("feature", "threshold", "gain", "rows", "value")]
        return cls(*parts, float(head["value"]), bool(head["node"]))


def fit_together(
    rows: DataFrame, label: str, fits: Sequence[tuple[float, int]], logistic: bool, settings: TreeSettings, store
) -> list[BoostedTrees]:
    """One ensemble per (learning rate, held-out fold) of ``fits``; fold -1 trains on all rows.

    ``rows`` has customer_id, the four features, the label and a fold. ``store`` writes a
    table to shared storage and reads it back. The result depends on the rows alone, not on
    how they are spread over files.
    """
    edges = _bin_edges(rows, settings.bins)
    folds = sorted({fold for _, fold in fits if fold >= 0})
    cells = store(_cells(rows, label, edges, folds))
    held = cells.count()
    if not held:
        raise ValueError("there are no rows to train on")
    spread = cells.repartition(min(-(-held // CELLS_PER_TASK), MOST_TASKS), *FEATURES).sortWithinPartitions(*FEATURES)
    forest = grow(store(spread), folds, [fold for _, fold in fits], [rate for rate, _ in fits], logistic, settings)
    return [BoostedTrees.of(forest, i, edges, logistic, settings.start) for i in range(len(fits))]
