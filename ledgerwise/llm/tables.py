"""Intermediate tables in the cluster's shared folder, and lookups that tolerate hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.plans.workspace import work_root

HEAVY_PARTS = 1000
"""A key is heavy when it holds more than this fraction (1 / parts) of all rows."""


def new_folder(spark: SparkSession, kind: str) -> str:
    """A folder nobody else uses, below the session's shared work folder."""
    return f"{work_root(spark)}/ledgerwise-text/{kind}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, kind: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Later steps then start from files every executor can read, so a lost executor
    costs only its own tasks and nothing upstream is computed twice.
    """
    path = new_folder(rows.sparkSession, kind)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing(rows: DataFrame, kind: str) -> Iterator[DataFrame]:
    """``rows`` as ``stored`` gives them, for the length of a ``with`` block.

    The folder made here is deleted when the block ends, so everything built from the table
    must have been written by then.
    """
    spark = rows.sparkSession
    path = new_folder(spark, kind)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def attach_by_key(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` joined to their group's row, without sending a hot key to one task.

    ``groups`` has one row per ``key`` with the number of ``rows`` that carry it in
    ``size``; ``total`` is the number of all rows. Fewer than ``HEAVY_PARTS`` keys can
    each hold more than 1/``HEAVY_PARTS`` of the rows, so those groups are broadcast and
    their rows stay where they are. All other keys go through a sort-merge join.
    """
    heavy = groups.where(F.col(size) * HEAVY_PARTS > total)
    keys = [r[0] for r in heavy.where(F.col(key).isNotNull()).select(key).collect()]
    if not keys:
        return rows.join(groups.hint("merge"), key)
    is_heavy = F.col(key).isin(keys)
    in_place = rows.where(is_heavy).join(F.broadcast(heavy), key)
    return in_place.unionByName(rows.where(~is_heavy).join(groups.where(~is_heavy).hint("merge"), key))
