"""Maintain the clean ledger and running totals from the purchase feed as it arrives.

The feed is a folder that receives Parquet files in load order: every record of a
file is loaded no earlier than every record of the files that arrived before it
(each delivery is one file, or several files that arrive together and that
``files_per_batch`` does not split). Spark's file source takes files oldest first. One streaming query reads the folder and, for
every micro-batch, in ``foreachBatch``:

1. keeps the earliest delivery of each txn_id within the batch;
2. drops txn_ids that any earlier batch has written, however long ago. The ids seen so
   far are a table of their own, split by id range, and only the ranges that occur in
   the batch are read;
3. parses dates and appends complete rows to the clean ledger and incomplete first
   deliveries to a quarantine (so a late, complete copy of a dropped txn_id is
   still recognised as a re-delivery);
4. appends the batch's partial totals per purchase month and per customer. Late
   purchases land in their own month whenever they arrive. Every ``compact_every``
   batches the partials since the last snapshot are folded into a new snapshot, so
   readers merge one snapshot with the few partials written after it.

Every output of batch N goes to a ``batch_id=N`` folder written in overwrite mode.
If a batch reruns after a failure, Spark replays the same files under the same
batch id and the rewrite replaces the partial output, so nothing is lost or
counted twice. Progress (which files each batch read) is kept in the query's
checkpoint folder; restarting with the same folder resumes after the last
committed batch. Readers merge the per-batch partial totals with one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwise import schemas
from ledgerwise.functions.dates import month_start
from ledgerwise.operators.explore import fill_months
from ledgerwise.plans.workspace import table_exists
from ledgerwise.sources.purchases import complete_rows, first_deliveries, with_purchase_date

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]

ID_RANGE = 10_000_000
"""txn_ids per folder of the table of seen ids."""


@dataclass(frozen=True)
class LedgerStreamPaths:
    """Output folders of the ledger stream under one root."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/clean_ledger"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def seen_ids(self) -> str:
        return f"{self.root}/seen_ids"

    @property
    def monthly(self) -> str:
        return f"{self.root}/monthly_partials"

    @property
    def customers(self) -> str:
        return f"{self.root}/customer_partials"

    @property
    def monthly_snapshots(self) -> str:
        return f"{self.root}/monthly_snapshots"

    @property
    def customer_snapshots(self) -> str:
        return f"{self.root}/customer_snapshots"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _merge_months(partials: DataFrame) -> DataFrame:
    return partials.groupBy("month_start").agg(
        F.sum("revenue").alias("revenue"), F.sum("records").alias("records")
    )


def _merge_customers(partials: DataFrame) -> DataFrame:
    return partials.groupBy("customer_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("purchases").alias("purchases"),
        F.sum("quantity").alias("quantity"),
        F.sum("spend").alias("spend"),
    )


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids present below ``path``, from its file listing (no data is read)."""
    if not table_exists(spark, path):
        return []
    ids = set()
    for name in spark.read.parquet(path).inputFiles():
        marker = name.split("batch_id=")
        if len(marker) > 1:
            ids.add(int(marker[1].split("/")[0]))
    return sorted(ids)


def _current_totals(
    spark: SparkSession, snapshots: str, partials: str, merge, upto: int | None = None
) -> DataFrame | None:
    """Latest snapshot (at or before ``upto``) merged with the partials written after it."""
    snap_ids = [i for i in _batch_ids(spark, snapshots) if upto is None or i <= upto]
    parts = []
    since = -1
    if snap_ids:
        since = snap_ids[-1]
        parts.append(spark.read.parquet(f"{snapshots}/batch_id={since}"))
    if table_exists(spark, partials):
        newer = spark.read.parquet(partials).where(F.col("batch_id") > since)
        if upto is not None:
            newer = newer.where(F.col("batch_id") <= upto)
        parts.append(newer.drop("batch_id"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return merge(out)


def read_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The purchase feed as a stream of Parquet files, oldest files first."""
    reader = spark.readStream.schema(schemas.PURCHASES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _id_range() -> Column:
    return F.floor(F.col("txn_id") / ID_RANGE).cast("bigint")


class _LedgerBatchWriter:
    """The per-batch step of the ledger stream (see the module docstring)."""

    def __init__(self, paths: LedgerStreamPaths, compact_every: int = 20):
        self.paths = paths
        self.compact_every = max(1, compact_every)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        for snapshots, partials, merge in (
            (self.paths.monthly_snapshots, self.paths.monthly, _merge_months),
            (self.paths.customer_snapshots, self.paths.customers, _merge_customers),
        ):
            merged = _current_totals(spark, snapshots, partials, merge, upto=batch_id)
            if merged is not None:
                merged.write.mode("overwrite").parquet(f"{snapshots}/batch_id={batch_id}")

    def _seen(self, spark: SparkSession, batch_id: int, batch: DataFrame) -> DataFrame | None:
        """txn_ids of earlier batches in the id ranges of this one."""
        if not table_exists(spark, self.paths.seen_ids):
            return None
        ranges = [r[0] for r in batch.select(_id_range().alias("r")).where("r is not null").distinct().collect()]
        seen = spark.read.parquet(self.paths.seen_ids)
        return seen.where((F.col("batch_id") < batch_id) & F.col("id_range").isin(ranges)).select("txn_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(spark, batch, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(spark, batch_id)

    def _write(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        firsts = first_deliveries(batch)
        seen = self._seen(spark, batch_id, batch)
        if seen is not None:
            firsts = firsts.join(seen, "txn_id", "left_anti")
        rows = with_purchase_date(firsts).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok = complete_rows(rows)
            clean = rows.where(ok)
            clean.write.mode("overwrite").parquet(f"{self.paths.ledger}/batch_id={batch_id}")
            rows.where(~ok).write.mode("overwrite").parquet(
                f"{self.paths.quarantine}/batch_id={batch_id}"
            )
            # Each range goes to one task. Else every task writes a file for every range.
            ids = rows.select("txn_id", _id_range().alias("id_range")).repartition("id_range")
            ids.write.mode("overwrite").partitionBy("id_range").parquet(f"{self.paths.seen_ids}/batch_id={batch_id}")
            clean.groupBy(month_start("purchase_date").alias("month_start")).agg(
                F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("records")
            ).write.mode("overwrite").parquet(f"{self.paths.monthly}/batch_id={batch_id}")
            clean.groupBy("customer_id").agg(
                F.min("purchase_date").alias("first_date"),
                F.max("purchase_date").alias("last_date"),
                F.count(F.lit(1)).alias("purchases"),
                F.sum("quantity").alias("quantity"),
                F.sum("price").alias("spend"),
            ).write.mode("overwrite").parquet(f"{self.paths.customers}/batch_id={batch_id}")
        finally:
            rows.unpersist()


def start_ledger_stream(
    feed: DataFrame,
    paths: LedgerStreamPaths,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the ledger stream; resumes from ``paths.checkpoint`` if it holds progress."""
    step = _LedgerBatchWriter(paths, compact_every)
    writer = feed.writeStream.foreachBatch(step).option(
        "checkpointLocation", paths.checkpoint
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_clean_ledger(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    """The clean ledger the stream has written so far."""
    return spark.read.parquet(paths.ledger).select(*LEDGER_COLUMNS)


def read_monthly_revenue(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    """Monthly revenue from the latest snapshot and newer partials, every month of the span."""
    totals = _current_totals(spark, paths.monthly_snapshots, paths.monthly, _merge_months)
    sums = totals.select("month_start", F.col("revenue").alias("_rev"))
    return fill_months(sums)


def read_customer_totals(spark: SparkSession, paths: LedgerStreamPaths) -> DataFrame:
    """Per-customer running totals from the latest snapshot and newer partials."""
    totals = _current_totals(spark, paths.customer_snapshots, paths.customers, _merge_customers)
    return totals.select(
        "customer_id",
        "first_date",
        "last_date",
        F.col("purchases").cast("bigint").alias("purchases"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("spend").cast("double").alias("spend"),
    )
