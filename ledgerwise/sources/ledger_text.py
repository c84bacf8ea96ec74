"""The headerless text export: parse accepted lines, quarantine the rest.

A line is accepted when, trimmed of white space, it splits into exactly four
fields: an ASCII-digit customer id that fits BIGINT, an eight-digit real yyyymmdd
date, an ASCII-digit quantity and a price exact to the cent. Blank lines, headers,
junk, three or five fields, impossible dates, full-width digits and currency signs
are rejected and kept verbatim. Every line lands on exactly one side.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise import schemas
from ledgerwise.functions.dates import parse_yyyymmdd
from ledgerwise.functions.text import line_fields

ACCEPTED_COLUMNS = [
    "line_id",
    "file_name",
    "line_no",
    "customer_id",
    "purchase_date",
    "quantity",
    "price",
]
REJECTED_COLUMNS = ["line_id", "file_name", "line_no", "line"]


def read_ledger_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read exported ledger lines from Parquet with their declared schema."""
    return spark.read.schema(schemas.LEDGER_LINES).parquet(path)


def read_ledger_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw export files as ledger lines: file name, line number and text.

    A line ends at a line feed, a carriage return or both together. ``line_no`` counts a
    file's lines from 1. Spark reads a large file in blocks, so a line's number is its
    place in its block plus the lines of the blocks before. The lines are checkpointed
    first, which fixes the blocks, and no task holds more than the lines of one block.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
        )
        .checkpoint()
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        raw.groupBy("_path", "_block")
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    )
    line_no = (F.col("_before") + F.col("_place") - F.col("_first") + 1).cast("int")
    return raw.join(blocks, ["_path", "_block"]).select("file_name", line_no.alias("line_no"), "line")


def _present(lines: DataFrame, columns: list[str]) -> list[str]:
    """``columns`` without ``line_id`` if the lines have none, as those read from files."""
    return [c for c in columns if c != "line_id" or c in lines.columns]


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields and an ``accepted`` flag."""
    # Split in a step of its own, so that a line is matched and split once for all fields.
    split = lines.select(*_present(lines, REJECTED_COLUMNS), line_fields(F.col("line")).alias("_fields"))
    field = F.col("_fields")
    parsed = split.select(
        *_present(lines, REJECTED_COLUMNS),
        field[0].try_cast("bigint").alias("customer_id"),
        parse_yyyymmdd(field[1]).alias("purchase_date"),
        field[2].try_cast("bigint").alias("quantity"),
        field[3].try_cast(schemas.MONEY).alias("price"),
    )
    typed = ["customer_id", "purchase_date", "quantity", "price"]
    return parsed.withColumn("accepted", reduce(and_, [F.col(c).isNotNull() for c in typed]))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed purchases from the accepted lines; identical lines stay separate."""
    return parse_ledger_lines(lines).where("accepted").select(*_present(lines, ACCEPTED_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines the parser does not accept, unchanged and untrimmed."""
    return parse_ledger_lines(lines).where(~F.col("accepted")).select(*_present(lines, REJECTED_COLUMNS))


def reject_reason(line: Column) -> Column:
    """Why a rejected line was refused, the first rule that applies.

    ``blank``, ``header``, ``field_count`` (not four fields), ``non_ascii_digit``,
    ``currency_sign``, ``bad_date`` (date field not a real yyyymmdd day) or
    ``bad_number`` (an id, quantity or price that is not a plain ASCII number that
    fits).
    """
    trimmed = F.regexp_replace(line, "\\A[ \\t\\r\\n]+|[ \\t\\r\\n]+\\z", "")
    fields = F.split(trimmed, "[ \\t\\r\\n]+")
    date_field = F.element_at(fields, 2)
    return (
        F.when(F.coalesce(trimmed, F.lit("")) == "", "blank")
        .when(F.lower(trimmed).rlike("\\Acustomer_id[ \\t]+date[ \\t]+quantity[ \\t]+price\\z"), "header")
        .when(F.size(fields) != 4, "field_count")
        .when(trimmed.rlike("[\\p{Nd}&&[^0-9]]"), "non_ascii_digit")
        .when(trimmed.contains("$"), "currency_sign")
        .when(parse_yyyymmdd(date_field).isNull(), "bad_date")
        .otherwise("bad_number")
    )


def reject_reasons(lines: DataFrame) -> DataFrame:
    """Rejected lines counted by reason, with the first line id of each reason."""
    rejected = rejected_lines(lines)
    return rejected.groupBy(reject_reason(F.col("line")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_id").alias("first_line_id")
    )


def text_ledger(accepted: DataFrame) -> DataFrame:
    """Accepted text rows in clean-ledger shape, ``line_id`` standing for ``txn_id``."""
    return accepted.select(
        F.col("line_id").alias("txn_id"),
        "customer_id",
        "purchase_date",
        "quantity",
        "price",
    )


@dataclass
class IngestResult:
    """Tables written by :func:`ingest_ledger_text`, re-read, plus line counts."""

    accepted: DataFrame
    rejected: DataFrame
    report: DataFrame


def _write_sides(lines: DataFrame, folder: str) -> None:
    """Parse the lines once: typed purchases go to one partition, rejected lines to the other."""
    side = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    text = F.when(~F.col("accepted"), F.col("line"))
    sides = parse_ledger_lines(lines).withColumns({"side": side, "line": text}).drop("accepted")
    sides.write.partitionBy("side").parquet(f"{folder}/lines")


def _read_sides(spark: SparkSession, folder: str, line_ids: bool) -> DataFrame:
    # The columns are named here, since an export without lines leaves no file to take them from.
    columns = "file_name string, line_no int, customer_id bigint, purchase_date date, quantity bigint, price {}, line string, side string"
    declared = ("line_id bigint, " if line_ids else "") + columns.format(schemas.MONEY.simpleString())
    return spark.read.schema(declared).parquet(f"{folder}/lines")


def ingest_ledger_text(lines: DataFrame, folder: str) -> IngestResult:
    """Parse lines, write accepted rows as a ledger table and the rest to quarantine.

    Both are partitions of one table below ``folder``, so the text is read and parsed once.
    The report counts the lines of either side, 0 included. It counts what was written, which
    takes no more than the files' footers and is right whatever tasks had to be repeated.
    """
    spark = lines.sparkSession
    _write_sides(lines, folder)
    side = F.col("side")
    counts = _read_sides(spark, folder, line_ids=True).agg(
        *[F.count_if(side == name).alias(name) for name in ("accepted", "rejected")]
    )
    report = counts.unpivot([], ["accepted", "rejected"], "side", "lines")
    report.write.parquet(f"{folder}/report")
    return read_ingest(spark, folder)


def load_ledger_files(spark: SparkSession, path: str, folder: str) -> IngestResult:
    """Load a folder of raw export files: a ledger, a quarantine and the line counts of each file.

    Both sides keep the file and line number of every line, and rejected lines stay as they are.
    """
    _write_sides(read_ledger_text_files(spark, path), folder)
    side = F.col("side")
    report = _read_sides(spark, folder, line_ids=False).groupBy("file_name").agg(
        *[F.count_if(side == name).alias(name) for name in ("accepted", "rejected")]
    )
    report.write.parquet(f"{folder}/report")
    return read_ingest(spark, folder, line_ids=False)


def read_ingest(spark: SparkSession, folder: str, line_ids: bool = True) -> IngestResult:
    """The tables of an earlier ingest; those loaded from files have no line ids."""
    sides = _read_sides(spark, folder, line_ids)
    accepted = sides.where("side = 'accepted'").select(*_present(sides, ACCEPTED_COLUMNS))
    rejected = sides.where("side = 'rejected'").select(*_present(sides, REJECTED_COLUMNS))
    return IngestResult(accepted, rejected, spark.read.parquet(f"{folder}/report"))
