"""Cross-validation folds and category ordering.

Folds are contiguous and unshuffled in customer_id order, so a rerun on the same
table gives the same folds: plain k-fold for the spend regressor and stratified
k-fold for the purchase classifier. Positions come from the distributed ranker, or from
where the rows lie if the features are stored in customer_id order, so no single task sees
all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.ranking import contiguous_fold
from ledgerwise.functions.sorted_tables import SortedTable, ranked


def _in_order(features: DataFrame | SortedTable, columns: list[str], buckets: int | None, **names) -> DataFrame:
    """``columns`` of the feature rows with their position in customer_id order."""
    rows = features if isinstance(features, SortedTable) else features.select(*columns)
    return ranked(rows, [F.col("customer_id")], "_r", buckets=buckets, **names)


def kfold_assign(features: DataFrame | SortedTable, k: int = 5, buckets: int | None = None) -> DataFrame:
    """Customers cut into k contiguous folds in id order; the first n mod k hold one more."""
    return _in_order(features, ["customer_id"], buckets, size_col="_n").select(
        "customer_id", contiguous_fold(F.col("_r") - 1, F.col("_n"), k).alias("fold")
    )


def stratified_kfold_assign(
    features: DataFrame | SortedTable, label: str = "spend_90_flag", k: int = 5, buckets: int | None = None
) -> DataFrame:
    """k contiguous folds cut separately within each class, keeping the class balance."""
    return _in_order(features, ["customer_id", label], buckets, within=[label], size_col="_m").select(
        "customer_id", label, contiguous_fold(F.col("_r") - 1, F.col("_m"), k).alias("fold")
    )


def _round_robin_allocation(sizes: list[int], k: int) -> list[list[int]]:
    """Per class (in encoded order), how many of its rows each fold receives.

    The classes' rows are laid end to end and dealt to folds 0, 1, ..., k-1 in turn;
    a class's share of fold f is the number of its positions congruent to f mod k.
    """
    allocation = []
    start = 0
    for size in sizes:
        per_fold = []
        for f in range(k):
            first = start + ((f - start) % k)
            end = start + size
            per_fold.append(0 if first >= end else (end - 1 - first) // k + 1)
        allocation.append(per_fold)
        start += size
    return allocation


def unshuffled_stratified_folds(
    features: DataFrame | SortedTable, label: str = "spend_90_flag", k: int = 5, buckets: int | None = None
) -> DataFrame:
    """Folds exactly as an unshuffled stratified k-fold splitter deals them.

    Classes are encoded in order of first appearance (by customer id). Fold shares
    per class come from dealing all rows, sorted by encoded class, round robin to
    the k folds; each class then fills its folds in blocks in customer order. This
    differs from per-class contiguous folds at the fold edges whenever the first
    class's size is not a multiple of k. The per-class sizes are a table with one
    row per class, so bringing them to the driver is bounded.
    """
    in_order = _in_order(features, ["customer_id", label], buckets, within=[label])
    rows = features.rows if isinstance(features, SortedTable) else features
    classes = (
        rows.groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("first_id"))
        .orderBy("first_id")
        .collect()
    )
    sizes = [row["n"] for row in classes]
    if classes and all(k > n for n in sizes):
        raise ValueError(f"every class has fewer than {k} rows")
    allocation = _round_robin_allocation(sizes, k)
    r0 = F.col("_r") - 1
    fold = F.lit(None).cast("int")
    for row, shares in zip(classes, allocation):
        cumulative = 0
        expr = F.lit(0)
        for f in range(k - 1):
            cumulative += shares[f]
            expr = expr + F.when(r0 >= cumulative, 1).otherwise(0)
        fold = F.when(F.col(label) == row[label], expr).otherwise(fold)
    return in_order.select("customer_id", label, fold.cast("int").alias("fold"))


def order_categories(
    df: DataFrame, category: str, value: str, group: str | None = None
) -> DataFrame:
    """Number categories by ascending median value (ties by name) within each group.

    One row per group and category; the window is partitioned by the group, whose
    partitions hold one row per category.
    """
    keys = [group] if group else []
    medians = df.groupBy(*keys, category).agg(F.median(value).alias("median_value"))
    order = Window.partitionBy(*keys).orderBy("median_value", category)
    return medians.withColumn("position", F.row_number().over(order).cast("bigint"))
