"""Global ranks and running totals computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task. The
helpers here instead range-partition the rows on the sort key, checkpoint them so
each row's bucket is fixed, count (or sum) each bucket, and broadcast the per-bucket
offsets. The offsets table has one row per bucket and group, so its size is bounded
by the number of buckets times the number of groups, never by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_rank_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _bucketed(df: DataFrame, keys: Sequence[Column], buckets: int | None) -> DataFrame:
    """Rows range-partitioned on ``keys`` and tagged with their bucket, checkpointed.

    The checkpoint pins each row's bucket, so the per-bucket counts and the ranks
    later computed from them come from the same assignment even if a task reruns.
    """
    ranged = df.repartitionByRange(_bucket_count(df, buckets), *keys)
    return ranged.withColumn(_BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def ordered_scan(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str | None = "rank",
    sums: dict[str, Column] | None = None,
    within: Sequence[str] = (),
    size_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Add a gapless 1-based rank and inclusive running sums in ``order``.

    ``order`` must be a total order (end it with a unique column) for the rank to be
    deterministic. ``within`` names low-cardinality grouping columns: ranks and sums
    restart in each group, and ``size_col`` (if given) receives the group's row count.
    """
    sums = dict(sums or {})
    within = list(within)
    keys = [F.col(c) for c in within] + list(order)
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    tagged = _bucketed(staged, keys, buckets)

    per_bucket = tagged.groupBy(_BUCKET, *within).agg(
        F.count(F.lit(1)).alias("_cnt"),
        *[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in sums],
    )
    before = Window.partitionBy(*within).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(
        _BUCKET,
        *within,
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off_cnt"),
        *[
            F.coalesce(F.sum(f"_s_{name}").over(before), F.lit(0)).alias(f"_off_{name}")
            for name in sums
        ],
        *(
            [F.sum("_cnt").over(Window.partitionBy(*within)).alias(size_col)]
            if size_col
            else []
        ),
    )

    in_bucket = Window.partitionBy(_BUCKET, *within).orderBy(*order)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(F.broadcast(offsets), [_BUCKET, *within])
    if rank_col:
        out = out.withColumn(
            rank_col, (F.col("_off_cnt") + F.row_number().over(in_bucket)).cast("bigint")
        )
    for name in sums:
        out = out.withColumn(
            name, F.col(f"_off_{name}") + F.sum(f"_v_{name}").over(running)
        )
    helper = [_BUCKET, "_off_cnt"] + [f"_off_{n}" for n in sums] + [f"_v_{n}" for n in sums]
    return out.drop(*helper)


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    within: Sequence[str] = (),
    size_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Gapless 1-based position of every row in ``order``; see :func:`ordered_scan`."""
    return ordered_scan(
        df, order, rank_col=rank_col, within=within, size_col=size_col, buckets=buckets
    )


def top_rows(
    df: DataFrame,
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
    buckets: int | None = None,
) -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank; exact for any ``n``.

    ``order`` must be a total order.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return global_rank(df, order, rank_col=rank_col, buckets=buckets).where(F.col(rank_col) <= n)


def contiguous_fold(rank0: Column, n: Column, k: int) -> Column:
    """Fold 0..k-1 of the zero-based position ``rank0`` among ``n`` ordered rows.

    Cuts the rows into k contiguous blocks, the first ``n mod k`` holding one row
    more than the others, as an unshuffled k-fold split does.
    """
    q = F.floor(n / F.lit(k)).cast("bigint")
    m = (n - q * F.lit(k)).cast("bigint")
    big = m * (q + F.lit(1))
    return (
        F.when(rank0 < big, F.floor(rank0 / (q + F.lit(1))))
        .otherwise(m + F.floor((rank0 - big) / q))
        .cast("int")
    )
