"""Saving and reloading tables and models, and the segment CSV export.

Tables are Parquet, which keeps column names, order and types. The CSV export is written by
the executors, as a folder of part files or as one file joined from them.
"""

from __future__ import annotations

import csv
import io
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.plans.boosting import BoostedTrees


class TableStore:
    """A folder of named Parquet tables with their earlier versions.

    Each save writes a folder of its own and then a small marker that names it. A save that
    stops halfway leaves no marker, so readers still get the table as it was, and a table can
    be replaced by something computed from itself.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as the newest version of ``name``."""
        version = uuid.uuid4().hex
        folder = f"{self.root}/{name}/{version}"
        df.write.parquet(folder)
        mark = self.spark.createDataFrame([(time.time_ns(), folder)], "saved_at bigint, folder string")
        mark.coalesce(1).write.parquet(f"{self.root}/{name}/versions/by={version}")

    def versions(self, name: str) -> list[str]:
        """The folders of all finished saves of ``name``, newest first."""
        marks = self.spark.read.parquet(f"{self.root}/{name}/versions").orderBy(F.desc("saved_at"))
        return [mark["folder"] for mark in marks.collect()]

    def load(self, name: str) -> DataFrame:
        """Read the newest version of ``name``."""
        return self.spark.read.parquet(self.versions(name)[0])


class ModelStore:
    """A folder of named, saved models."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, model: BoostedTrees) -> None:
        model.save(self.path(name))

    def load(self, name: str) -> BoostedTrees:
        return BoostedTrees.load(self.path(name))


def _join_files(spark: SparkSession, folder: str, header: list[str], target: str) -> None:
    """One file at ``target``: a header line, then the bytes of every part file below ``folder``."""
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    line = io.StringIO()
    csv.writer(line, lineterminator="\n").writerow(header)
    files = hadoop.fs.Path(target).getFileSystem(conf)
    parts = sorted(f.getPath().toString() for f in files.globStatus(hadoop.fs.Path(f"{folder}/part-*")))
    out = files.create(hadoop.fs.Path(target))
    try:
        out.write(bytearray(line.getvalue().encode()))
        for part in parts:
            source = files.open(hadoop.fs.Path(part))
            try:
                hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()


def export_segment_csv(segment: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Write every column of a segment as CSV with a header line, then read it back typed.

    The folder holds one file per part of the segment, or one file in all. That one is
    joined from parts that executors wrote side by side, so no task handles all rows.
    """
    spark = segment.sparkSession
    if single_file:
        segment.write.csv(f"{path}/_parts")
        _join_files(spark, f"{path}/_parts", segment.columns, f"{path}/segment.csv")
        parts = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_parts")
        parts.getFileSystem(spark._jsc.hadoopConfiguration()).delete(parts, True)
    else:
        segment.write.option("header", True).csv(path)
    return spark.read.option("header", True).schema(segment.schema).csv(path)
