"""Where jobs write their tables: the shared folder the session names for checkpoints."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

WORK_DIR_KEY = "spark.ledgerwise.work_dir"

RULES_VERSION = 4
"""Raised with every change that makes stored tables outdated, such as a new cleaning rule."""


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and models below.

    ``spark.ledgerwise.work_dir`` when the session sets it, otherwise the session's
    checkpoint folder (``spark.checkpoint.dir``, or the one set on the context), so
    executors on every machine see the tables. The library never invents a local
    folder; the session must name one.
    """
    root = (
        spark.conf.get(WORK_DIR_KEY, None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint of the files below ``path``: their paths, sizes and change times.

    Lists the files through the ``binaryFile`` source without reading their
    content, so the cost is a file listing, not a scan of the data.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "modificationTime", "length")
    )
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")).alias("h"),
    ).first()
    return f"{row['n']:x}-{int(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored(rows: DataFrame, kind: str = "step") -> DataFrame:
    """``rows`` written to a fresh folder of the shared storage and read back."""
    path = f"{work_root(rows.sparkSession)}/ledgerwise/{kind}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _finished(spark: SparkSession, path: str) -> str | None:
    try:
        marks = spark.read.parquet(f"{path}/finished")
        return marks.agg(F.min("folder")).first()[0]
    except AnalysisException:
        return None


def published(spark: SparkSession, path: str, build: Callable[[str], object]) -> str:
    """The folder of a finished output kept below ``path``, built on first use.

    ``build`` writes the output to the fresh folder it is given. Only then does a small
    marker name that folder, and only marked folders are read, so what a stopped job left
    half-written is never taken for finished. Sessions that build the same output at once
    write to folders of their own, and all later readers settle on the same one.
    """
    if folder := _finished(spark, path):
        return folder
    name = uuid.uuid4().hex
    folder = f"{path}/{name}"
    build(folder)
    # A folder for each marker: two jobs that write to one folder at once break each other.
    mark = spark.createDataFrame([(folder,)], "folder string").coalesce(1)
    mark.write.parquet(f"{path}/finished/by={name}")
    return _finished(spark, path)


def settings_key(*settings: object) -> str:
    """A short name for a combination of settings and the current version of the rules."""
    return hashlib.sha256(repr((RULES_VERSION, settings)).encode()).hexdigest()[:12]
