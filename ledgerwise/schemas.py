"""Declared schemas of the inputs and the column names shared by the jobs."""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

# The typed purchase feed: one row per delivered purchase record.
PURCHASES = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("date_code", IntegerType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("loaded_at", TimestampType()),
    ]
)

# The clean ledger: one row per purchase, dates parsed, incomplete rows dropped.
LEDGER = StructType(
    [
        StructField("txn_id", LongType()),
        StructField("customer_id", LongType()),
        StructField("purchase_date", DateType()),
        StructField("quantity", LongType()),
        StructField("price", MONEY),
        StructField("loaded_at", TimestampType()),
    ]
)

# The headerless text export, one row per line of an export file.
LEDGER_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

# Scores from an earlier model run.
CUSTOMER_SCORES = StructType(
    [
        StructField("customer_id", LongType()),
        StructField("pred_spend", DoubleType()),
        StructField("pred_prob", DoubleType()),
        StructField("scored_at", TimestampType()),
    ]
)

# The four model features, in the order the models see them.
FEATURES = ["recency", "frequency", "price_sum", "price_mean"]


def target_columns(horizon: int = 90) -> tuple[str, str]:
    """Names of the two targets: spend in the ``horizon`` days after the cutoff, and whether there was any."""
    return f"spend_{horizon}_total", f"spend_{horizon}_flag"


def feature_table_columns(horizon: int = 90) -> list[str]:
    """Columns of a feature table whose targets span ``horizon`` days."""
    return ["customer_id", *FEATURES, *target_columns(horizon)]


FEATURE_TABLE_COLUMNS = feature_table_columns()
