"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per distinct
text ever seen. A new load is reduced to one row per digest, sort-merge anti-joined with
the index (whose buckets need no shuffle), and what remains is appended. Everything is
built from DataFrame operations; texts never leave the scan stage, only digests do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import attach_by_key, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii_case(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes ''.

    ``lower`` does the same as ``translate`` on pure ASCII text and is faster.
    """
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class DigestIndex:
    """Digests of every text kept so far, stored at ``location``.

    Opening the same location again, in any later session, continues the same index;
    ``buckets`` must then be the same. One bucket should hold a few hundred megabytes
    of 40-byte rows at the size the index is expected to reach.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 32):
        self.spark = spark
        self.buckets = buckets
        self.table = "text_digests_" + hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:24]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{location}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, load: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add a load of documents and return what became of each of its rows.

        Columns: doc_id, keep_id (the document that stays for this text), group_size
        (rows of this load with the text), kept, text_sha256. Within a load the largest
        id of equal texts stays; a text that the index already holds keeps its earlier
        document, so none of the load's copies is kept. Texts are equal when identical
        after lower-casing A-Z; a null text counts as empty. Repeated rows with one id
        share one outcome. An empty load gives an empty result. Other columns of the
        load are not read. Adding the same load again after a failure changes nothing.
        """
        digests = stored(
            load.select(
                F.col(doc_id).cast("bigint").alias("doc_id"),
                F.unhex(F.sha2(fold_ascii_case(F.col(text)), 256)).alias("digest"),
            ),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.max("doc_id").alias("newest"), F.count(F.lit(1)).alias("group_size")
        )
        unseen = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        unseen.select("digest", F.col("newest").alias("keep_id")).repartition(
            self.buckets, "digest"
        ).write.insertInto(self.table)

        self.spark.catalog.refreshTable(self.table)
        kept = stored(
            groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size"),
            "digest-groups",
        )
        outcome = attach_by_key(digests, kept, "digest", "group_size", digests.count())
        return outcome.select(
            "doc_id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
