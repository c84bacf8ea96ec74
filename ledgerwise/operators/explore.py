"""Exploration of the clean ledger: first purchases, revenue over time, timelines.

Ledger order is txn_id order: "first" ties and "first to appear" are decided by the
smallest txn_id, never by customer id. Month series cover every calendar month
from the first to the last purchase month, empty months shown as zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.dates import month_start
from ledgerwise.functions.sorted_tables import SortedTable, ranked


def ledger_order_key(date_col: str = "purchase_date", txn_col: str = "txn_id") -> F.Column:
    """One exact number ordering purchases by day, then txn_id: DECIMAL(38,0).

    The day number (shifted to be non-negative) fills the digits above 10^20 and the
    txn_id (shifted by 2^63) the 20 digits below, so no two purchases share a key and
    the key sorts as the pair does. A fixed-width key keeps the aggregates that pick
    "first" rows hash-based with a map-side combine, where a struct minimum would
    make Spark sort every row of the ledger.
    """
    wide = "decimal(38,0)"
    day = F.unix_date(F.col(date_col)).cast(wide) + F.lit(Decimal(719_163)).cast(wide)
    txn = F.col(txn_col).cast(wide) + F.lit(Decimal(2**63)).cast(wide)
    return day * F.lit(Decimal(10**20)).cast(wide) + txn


def first_purchase(ledger: DataFrame) -> DataFrame:
    """Each customer's earliest purchase, same-day ties going to the smaller txn_id."""
    keyed = ledger.select(
        "customer_id", "txn_id", "purchase_date", "quantity", "price", ledger_order_key().alias("_key")
    )
    return keyed.groupBy("customer_id").agg(
        F.min_by("txn_id", "_key").alias("first_txn_id"),
        F.min("purchase_date").alias("first_date"),
        F.min_by("quantity", "_key").alias("quantity"),
        F.min_by("price", "_key").alias("price"),
    )


def cohort_range(ledger: DataFrame) -> DataFrame:
    """Earliest and latest first-purchase date over all customers (no cohort filter)."""
    firsts = ledger.groupBy("customer_id").agg(F.min("purchase_date").alias("first_date"))
    return firsts.agg(
        F.min("first_date").alias("earliest_first_date"),
        F.max("first_date").alias("latest_first_date"),
    )


def monthly_revenue(ledger: DataFrame) -> DataFrame:
    """Sum of price per calendar month, labelled by its first day, empty months as 0."""
    return fill_months(
        ledger.groupBy(month_start("purchase_date").alias("month_start")).agg(F.sum("price").alias("_rev"))
    )


def fill_months(sums: DataFrame) -> DataFrame:
    """Monthly decimal sums ``_rev`` as revenue, with a row of 0 for every month left out between them.

    There is one row per month of the calendar, so a window over all of them is small.
    """
    following = F.lead("month_start").over(Window.orderBy("month_start"))
    until = F.coalesce(F.add_months(following, -1), F.col("month_start"))
    months = F.sequence("month_start", until, F.expr("INTERVAL 1 MONTH"))
    filled = sums.select(F.col("month_start").alias("_from"), "_rev", months.alias("_months")).select(
        F.explode("_months").alias("month_start"), "_from", "_rev"
    )
    revenue = F.when(F.col("month_start") == F.col("_from"), F.col("_rev").cast("double")).otherwise(0.0)
    return filled.select("month_start", F.coalesce(revenue, F.lit(0.0)).alias("revenue"))


def next_purchase_timing(ledger: DataFrame) -> DataFrame:
    """When each customer is due to buy again, and how many days overdue that is.

    The rhythm is the median number of days between a customer's purchase days; several
    purchases on one day count as one. The due date lies that long after the last
    purchase day, half a day rounded up. Customers with one purchase day have no rhythm:
    their gap, due date and overdue days are null. A customer has at most one row per
    calendar day once days are distinct, which bounds every group.
    """
    last_day = ledger.agg(F.max("purchase_date")).scalar()
    before = F.lag("purchase_date").over(Window.partitionBy("customer_id").orderBy("purchase_date"))
    rhythm = (
        ledger.select("customer_id", "purchase_date")
        .distinct()
        .withColumn("gap", F.datediff("purchase_date", before))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.max("purchase_date").alias("last_date"),
            F.median("gap").alias("median_gap"),
        )
    )
    due = F.date_add("last_date", F.floor(F.col("median_gap") + 0.5).cast("int"))
    overdue = F.datediff(last_day, F.col("due_date"))
    return rhythm.withColumn("due_date", due).withColumn(
        "overdue_days", F.when(overdue > 0, overdue).when(overdue <= 0, 0).cast("bigint")
    )


def first_appearances(ledger: DataFrame) -> DataFrame:
    """Every customer with the smallest txn_id they have."""
    return ledger.groupBy("customer_id").agg(F.min("txn_id").alias("first_txn_id"))


def by_appearance() -> list[Column]:
    """Earliest in the ledger first."""
    return [F.col("first_txn_id"), F.col("customer_id")]


def distinct_customers(ledger: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every customer numbered by first appearance (smallest txn_id), from 1 without gaps."""
    return numbered_customers(first_appearances(ledger), buckets)


def numbered_customers(appearances: DataFrame | SortedTable, buckets: int | None = None) -> DataFrame:
    """What ``distinct_customers`` gives for the ledger behind these ``first_appearances``."""
    return ranked(appearances, by_appearance(), "appearance_rank", buckets=buckets).select(
        "customer_id", "first_txn_id", "appearance_rank"
    )


def first_n_customers(ledger: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` customers to appear in the ledger, with their appearance rank.

    A top-k: Spark keeps the n smallest first txn_ids per task and merges them, so
    only n rows per task reach the final merge.
    """
    top = first_appearances(ledger).orderBy("first_txn_id", "customer_id").limit(n)
    order = Window.orderBy("first_txn_id", "customer_id")
    return top.select(
        "customer_id", F.row_number().over(order).cast("bigint").alias("appearance_rank")
    )


def customer_daily_totals(ledger: DataFrame) -> DataFrame:
    """Quantity, spend and purchase count per customer and day with purchases."""
    return ledger.groupBy("customer_id", "purchase_date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("price").cast("double").alias("price"),
        F.count(F.lit(1)).alias("purchases"),
    )


def filter_customers(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """All purchases of the customers listed in ``customers`` (a semi join on customer_id)."""
    return ledger.join(customers.select("customer_id"), "customer_id", "left_semi")


def customer_timelines(ledger: DataFrame, n: int = 10) -> DataFrame:
    """Daily totals of the first ``n`` customers to appear, over the whole date range.

    The chosen customers are at most ``n`` rows, so they are broadcast to the ledger.
    """
    chosen = first_n_customers(ledger, n)
    rows = ledger.join(F.broadcast(chosen), "customer_id")
    return rows.groupBy("customer_id", "appearance_rank", "purchase_date").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("price").cast("double").alias("price"),
        F.count(F.lit(1)).alias("purchases"),
    )


def cohort_monthly_activity(ledger: DataFrame) -> DataFrame:
    """Per first-purchase month (cohort) and later month: cohort size, active buyers, revenue.

    The ledger is first reduced to one row per customer and month, so a customer
    with a very large share of the rows adds at most one row per month to the
    shuffles that follow.
    """
    active = ledger.groupBy("customer_id", month_start("purchase_date").alias("month")).agg(
        F.sum("price").alias("_rev")
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("_active"), F.sum("_rev").alias("_rev"))
    )
    last_month = ledger.agg(month_start(F.max("purchase_date"))).scalar()
    grid = sizes.select(
        "cohort_month",
        "cohort_size",
        F.posexplode(
            F.sequence("cohort_month", last_month, F.expr("INTERVAL 1 MONTH"))
        ).alias("month_offset", "month"),
    )
    return grid.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.col("month_offset").cast("int").alias("month_offset"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.coalesce(F.col("_active"), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce(F.col("_rev").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def utc_date(ts_col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / 86_400_000_000).cast("int"))


def late_arrival_report(ledger: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per purchase month: records, records loaded more than ``late_after_days`` late, max delay."""
    delay = F.datediff(utc_date("loaded_at"), F.col("purchase_date"))
    return (
        ledger.select(month_start("purchase_date").alias("month_start"), delay.alias("d"))
        .groupBy("month_start")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("d") > late_after_days).alias("late_records"),
            F.max("d").cast("bigint").alias("max_delay_days"),
        )
    )


def approx_monthly_buyers(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month from mergeable HyperLogLog++ sketches."""
    return ledger.groupBy(month_start("purchase_date").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("buyers")
    )
