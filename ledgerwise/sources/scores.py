"""Scores from an earlier model run, as delivered to the segment jobs."""

from pyspark.sql import DataFrame, SparkSession

from ledgerwise import schemas


def read_customer_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read stored customer scores with their declared schema."""
    return spark.read.schema(schemas.CUSTOMER_SCORES).parquet(path)
