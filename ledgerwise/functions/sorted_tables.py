"""Tables stored in order, so that a row's rank is where it lies.

Ranking any other table takes a range shuffle and a checkpoint of all its rows, each time.
Here the rows are shuffled and sorted once, when the table is written. From then on the rank
is the number of rows in earlier files plus the row's place in its own file, both of which
Parquet knows, and a filter on the sort key skips the files and row groups it rules out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.ranking import global_rank


def write_sorted(rows: DataFrame, order: Sequence[Column], folder: str, files: int | None = None) -> None:
    """Write ``rows`` to ``folder`` as Parquet files that follow each other in ``order``.

    ``order`` should end with a unique column. Ranks are then well defined, and no value of
    the first column is too frequent for one file. Each task writes one file; how many there
    are follows from the size of the table unless ``files`` says so.
    """
    ordered = rows.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
    ordered.write.option("maxRecordsPerFile", 0).parquet(folder)


class SortedTable:
    """A table written by :func:`write_sorted`, or those of its rows that meet a condition."""

    def __init__(self, spark: SparkSession, folder: str, condition: Column | None = None):
        self.spark = spark
        self.folder = folder
        self.condition = condition

    @property
    def rows(self) -> DataFrame:
        """The rows as an ordinary DataFrame."""
        table = self.spark.read.parquet(self.folder)
        return table if self.condition is None else table.where(self.condition)

    def where(self, condition: Column) -> SortedTable:
        """Only the rows that meet ``condition``; ranks are counted among them."""
        both = condition if self.condition is None else self.condition & condition
        return SortedTable(self.spark, self.folder, both)

    def ranked(self, rank_col: str = "rank", within: Sequence[str] = (), size_col: str | None = None) -> DataFrame:
        """The rows with their gapless 1-based rank in stored order.

        ``within`` names columns of few values: ranks restart in each such group, and
        ``size_col``, if given, receives the group's number of rows. The whole table is
        ranked without a shuffle; a filtered or grouped one is numbered file by file.
        """
        within = list(within)
        file_no = F.regexp_extract(F.col("_metadata.file_name"), "part-([0-9]+)", 1).cast("int")
        rows = self.rows.select("*", file_no.alias("_file"), F.col("_metadata.row_index").alias("_row"))
        # One row per file and group, so the window and the broadcast below stay small.
        files = rows.groupBy("_file", *within).agg(F.count(F.lit(1)).alias("_held"))
        group = Window.partitionBy(*within)
        earlier = group.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
        sizes = [F.sum("_held").over(group).alias(size_col)] if size_col else []
        offsets = files.select(
            F.col("_file").alias("_of"),
            *[F.col(c).alias(f"_of_{c}") for c in within],
            F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
            *sizes,
        )
        if within or self.condition is not None:
            place = F.row_number().over(Window.partitionBy("_file", *within).orderBy("_row"))
        else:
            place = F.col("_row") + 1
        same = F.col("_file") == F.col("_of")
        for c in within:
            same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
        numbered = rows.withColumn("_place", place).join(F.broadcast(offsets), same)
        rank = (F.col("_before") + F.col("_place")).cast("bigint").alias(rank_col)
        columns = [c for c in rows.columns if c not in ("_file", "_row")]
        return numbered.select(*columns, rank, *([size_col] if size_col else []))


def ranked(
    rows: DataFrame | SortedTable,
    order: Sequence[Column],
    rank_col: str = "rank",
    within: Sequence[str] = (),
    size_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """``rows`` with their rank in ``order``, in which a sorted table must have been written."""
    if isinstance(rows, SortedTable):
        return rows.ranked(rank_col, within, size_col)
    return global_rank(rows, order, rank_col, within, size_col, buckets)
