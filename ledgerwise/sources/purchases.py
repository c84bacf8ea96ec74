"""The typed purchase feed: read, validate, de-duplicate and clean.

The clean ledger every other job reads is built here: one row per txn_id (its
first delivery), with the integer ``yyyymmdd`` code parsed to a date and every row
that misses a date, quantity or price dropped. Different txn_ids with identical
content are genuine repeat purchases and are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions.dates import parse_yyyymmdd

CONTENT = ["customer_id", "date_code", "quantity", "price"]


def read_purchases(spark: SparkSession, path: str) -> DataFrame:
    """Read the typed feed from Parquet with its declared schema."""
    return spark.read.schema(schemas.PURCHASES).parquet(path)


def parse_purchase_dates(purchases: DataFrame) -> DataFrame:
    """Every feed row with ``purchase_date`` parsed from ``date_code``; bad codes give null."""
    return purchases.select(
        "txn_id",
        "loaded_at",
        "date_code",
        parse_yyyymmdd("date_code").alias("purchase_date"),
    )


def with_purchase_date(purchases: DataFrame) -> DataFrame:
    """Feed rows in ledger shape: ``date_code`` replaced by the parsed ``purchase_date``."""
    return purchases.select(
        "txn_id",
        "customer_id",
        parse_yyyymmdd("date_code").alias("purchase_date"),
        "quantity",
        "price",
        "loaded_at",
    )


def complete_rows(rows: DataFrame) -> Column:
    """Predicate: the row has a purchase date, a quantity and a price."""
    return (
        F.col("purchase_date").isNotNull()
        & F.col("quantity").isNotNull()
        & F.col("price").isNotNull()
    )


def drop_incomplete_purchases(purchases: DataFrame) -> DataFrame:
    """Rows whose parsed date, quantity and price are all present; nothing de-duplicated."""
    rows = with_purchase_date(purchases)
    return rows.where(complete_rows(rows))


def first_deliveries(purchases: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per txn_id: the delivery with the earliest ``loaded_at``, with the columns of ``also``.

    ``(txn_id, loaded_at)`` identifies a delivery, so taking each field from the row
    with the smallest ``loaded_at`` picks one whole delivery. Every aggregation
    buffer is fixed-width, which lets Spark use a hash aggregate (and skip the
    map-side pass when keys barely repeat) instead of sorting the feed.
    """
    first = [F.min_by(c, "loaded_at").alias(c) for c in (*CONTENT, *also)]
    return purchases.groupBy("txn_id").agg(*first, F.min("loaded_at").alias("loaded_at"))


def clean_ledger(purchases: DataFrame) -> DataFrame:
    """The clean ledger: first delivery per txn_id, dates parsed, incomplete rows dropped."""
    return drop_incomplete_purchases(first_deliveries(purchases))


def write_clean_ledger(purchases: DataFrame, path: str) -> DataFrame:
    """Write the clean ledger as Parquet (replacing an earlier copy) and return it, re-read."""
    clean_ledger(purchases).write.mode("overwrite").parquet(path)
    return purchases.sparkSession.read.schema(schemas.LEDGER).parquet(path)


def redelivery_report(purchases: DataFrame) -> DataFrame:
    """One row per txn_id delivered more than once, and whether its copies disagree.

    A field disagrees when its smallest and largest value differ, or when some
    copies hold it and others do not; two nulls count as equal. All buffers are
    fixed-width, so this runs as a hash aggregate.
    """
    aggs = []
    differs = F.lit(False)
    for c in CONTENT:
        aggs += [F.min(c).alias(f"_lo_{c}"), F.max(c).alias(f"_hi_{c}"), F.count(c).alias(f"_n_{c}")]
        some_null = (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("deliveries"))
        differs = differs | (F.col(f"_lo_{c}") != F.col(f"_hi_{c}")) | some_null
    return (
        purchases.groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            *aggs,
        )
        .where(F.col("deliveries") >= 2)
        .select(
            "txn_id",
            "deliveries",
            "first_loaded_at",
            "last_loaded_at",
            F.coalesce(differs, F.lit(False)).alias("content_differs"),
        )
    )


def profile_table(df: DataFrame, stage: str) -> DataFrame:
    """Per column: stage, name, Spark type name, non-null count and row count.

    One aggregation pass computes every count; ``stack`` then turns the single wide
    row into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    pieces = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}', _nn{i}" for i, f in enumerate(fields)
    )
    return counts.select(
        F.lit(stage).alias("stage"),
        F.expr(f"stack({len(fields)}, {pieces}) as (column_name, data_type, non_null)"),
        F.col("_rows").alias("row_count"),
    ).select(
        "stage",
        "column_name",
        "data_type",
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("row_count").cast("bigint").alias("row_count"),
    )


def profile_purchases(purchases: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Column profile of the feed as stored ('raw') and of the clean ledger ('clean')."""
    ledger = clean_ledger(purchases) if ledger is None else ledger
    return profile_table(purchases, "raw").unionByName(profile_table(ledger, "clean"))
