"""A clean ledger that takes in delivery files as they arrive.

The store keeps the deliveries of every txn_id, incomplete ones included, in folders of one id
range each. A load reads only files it hasn't seen and adds a folder to each range they touch.
Readers take the earliest delivery from all folders of a range. Once a range has more than
``MOST_PARTS`` folders, the load that added the last one merges them, so a purchase is written
anew only every few loads. One small table then names the current folders of every range and the
files loaded so far. It is saved last and in one step, so a load that stops halfway changes
nothing and can be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ledgerwise import schemas
from ledgerwise.functions.dates import parse_yyyymmdd
from ledgerwise.plans.storage import TableStore
from ledgerwise.sources.purchases import complete_rows, first_deliveries

STATE = "kind string, name string, folder string"
FILE = "delivery_file"
MOST_PARTS = 8
DELIVERIES = StructType([*schemas.PURCHASES.fields, StructField(FILE, StringType())])


class LedgerStore:
    """The ledger below ``root``. Ranges of ``range_ids`` ids should fill a few large files each."""

    def __init__(self, spark: SparkSession, root: str, range_ids: int = 10_000_000):
        self.spark, self.root, self.range_ids = spark, root.rstrip("/"), range_ids
        self.tables = TableStore(spark, f"{self.root}/state")

    def _state(self) -> DataFrame:
        try:
            return self.tables.load("current")
        except AnalysisException:
            return self.spark.createDataFrame([], STATE)

    def _folders(self) -> dict[str, list[str]]:
        """The folders of every id range."""
        folders: dict[str, list[str]] = {}
        for r in self._state().where("kind = 'range'").orderBy("folder").collect():
            folders.setdefault(r["name"], []).append(r["folder"])
        return folders

    def _rows(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], DELIVERIES)
        return self.spark.read.schema(DELIVERIES).parquet(*folders)

    def _write(self, deliveries: DataFrame) -> dict[str, str]:
        """Write the first delivery of each txn_id and return the new folder of every id range."""
        target = f"{self.root}/ranges/{uuid.uuid4().hex}"
        part = F.floor(F.col("txn_id") / self.range_ids)
        rows = first_deliveries(deliveries, (FILE,)).withColumn("id_range", part)
        rows.repartition("id_range", F.pmod("txn_id", F.lit(8))).write.partitionBy("id_range").parquet(target)
        ranges = self.spark.read.parquet(target).select(F.col("id_range").cast("string")).distinct()
        return {r["id_range"]: f"{target}/id_range={r['id_range']}" for r in ranges.collect()}

    def new_files(self, paths: Sequence[str]) -> list[str]:
        """Files at or below ``paths`` that no load has taken in, or that changed since."""
        listed = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
        mark = F.concat_ws("|", "length", F.col("modificationTime").cast("string"))
        offered = listed.select(F.col("path").alias("name"), mark.alias("folder"))
        known = self._state().where("kind = 'file'").select("name", "folder")
        return sorted(r["name"] for r in offered.join(known, ["name", "folder"], "left_anti").collect())

    def load(self, paths: Sequence[str]) -> list[str]:
        """Take in the new files at or below ``paths`` and return them.

        Afterwards the ledger is what a full load of all files so far would give, whatever
        their order: of several deliveries of a purchase the earliest counts.
        """
        files = self.new_files(paths)
        if not files:
            return files
        delivered = self.spark.read.schema(schemas.PURCHASES).parquet(*files)
        delivered = delivered.withColumn(FILE, F.col("_metadata.file_path"))
        folders = self._folders()
        added = self._write(delivered)
        for r, folder in added.items():
            folders.setdefault(r, []).append(folder)
        if crowded := [r for r in added if len(folders[r]) > MOST_PARTS]:
            merged = self._write(self._rows([folder for r in crowded for folder in folders[r]]))
            folders |= {r: [folder] for r, folder in merged.items()}
        sizes = self.spark.read.format("binaryFile").load(files)
        mark = F.concat_ws("|", "length", F.col("modificationTime").cast("string"))
        seen = sizes.select(F.lit("file").alias("kind"), F.col("path").alias("name"), mark.alias("folder"))
        current = self.spark.createDataFrame([("range", r, folder) for r, own in folders.items() for folder in own], STATE)
        known = self._state().where("kind = 'file'").join(seen.select("name"), "name", "left_anti").select("kind", "name", "folder")
        self.tables.save("current", current.unionByName(known).unionByName(seen).coalesce(1))
        return files

    def ledger(self) -> DataFrame:
        """The clean ledger, with the file that brought each row in ``delivery_file``."""
        parts = [folder for own in self._folders().values() for folder in own]
        rows = first_deliveries(self._rows(parts), (FILE,)).withColumn("purchase_date", parse_yyyymmdd("date_code"))
        return rows.where(complete_rows(rows)).select(*schemas.LEDGER.names, FILE)
