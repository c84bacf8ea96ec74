"""Web archives: writing pages as WARC records and reading records back in parallel.

Archives are cut into splits for reading, and a page may itself contain text that looks
like a record, so a split alone cannot tell where records start. Reading goes by the
chain of record lengths instead:

1. Tasks cut their split at every ``WARC/1.`` line start. Each piece that parses as a
   record head is a candidate; its length gives the offset of its successor. Within a
   split the successors are followed to the first offset beyond it.
2. From the start of each file, pointer jumping over these links marks where the true
   chain enters every split. Candidates off the chain are text inside pages.
3. Tasks walk their split from its entry and emit the records. Payloads that were cut
   by a look-alike are put together again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import attach_by_key, stored

SEPARATOR = "\nWARC/1."
GAP = len(SEPARATOR)
REVISIT_BYTES = 100
"""Payloads from this size on are stored once; equal later ones refer to them."""

_LENGTH = re.compile(rb"\r\ncontent-length:[ \t]*(\d+)[ \t]*\r\n", re.IGNORECASE)


def revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of every page whose payload an earlier page id holds."""
    rows = stored(
        pages.where(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("digest")),
        "page-digests",
    )
    groups = (
        rows.groupBy("digest")
        .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    found = attach_by_key(rows, stored(groups, "equal-pages"), "digest", "copies", rows.count())
    return found.where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC 1.1 record per page (page_id, url, html) to a new folder of archives.

    The record holds the HTTP response with the html in UTF-8 as its body. Of equal
    bodies of at least ``REVISIT_BYTES`` bytes the one with the smallest page id is
    written; the others become revisit records, which keep the HTTP head only. A null
    html or url is empty. Line breaks in an address are removed. Rows with a null page id
    are left out; repeated rows each get a record. Other columns are not read.
    """
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\\r\\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    )
    earlier = stored(revisits(pages), "revisits")
    digest = F.sha2("html", 256)
    rows = pages.withColumn("digest", digest).join(earlier, ["page_id", "digest"], "left")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    revisit_fields = F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
        F.format_string("WARC-Refers-To: <urn:page:%d>\r\n", "refers_to"),
    )
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(is_revisit, "revisit").otherwise("response"),
        F.format_string("\r\nWARC-Record-ID: <urn:page:%d>\r\n", "page_id"),
        F.lit(f"WARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\n"),
        F.when(is_revisit, revisit_fields).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
        block,
        F.lit("\r\n\r"),  # the text writer ends every row with the last line feed
    )
    rows.select(record.alias("value")).write.text(path)


def _head(piece: bytes, first: bool) -> tuple[int, int] | None:
    """Where the block of a record starts in its piece, and its length; None if no head.

    Pieces start after the separator; only a file's first piece holds the version's
    start itself.
    """
    at = 0
    if first:
        if not piece.startswith(b"WARC/1."):
            return None
        at = 7
    end = piece.find(b"\r\n\r\n", at)
    if end < 0 or piece[at + 1 : at + 3] != b"\r\n":
        return None
    length = _LENGTH.search(piece, at, end + 2)
    return (end + 4, int(length[1])) if length else None


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, bytes]]:
    """((file, split, entry), offset in the split, bytes) of every piece, in file order."""
    now, at = None, 0
    for batch in batches:
        for file, split, entry, piece in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
            if now is None or (file, split) != now[:2]:
                now, at = (file, split, entry), 0
            yield now, at, piece
            at += len(piece) + GAP


def _split_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per candidate: its offset in the split and the first offset of its chain beyond it."""
    key, following, after, length, plain = None, {}, None, 0, True
    for now, at, piece in _pieces(batches):
        if now != key:
            if key is not None:
                yield _links_of(key, following, length, plain and after in (length, length - 1))
            key, following, plain = now, {}, True
        else:
            plain = plain and after == at
        head = _head(piece, at == 0 and now[1] == 0)
        after = at + sum(head) + 3 + GAP if head else None
        length = at + len(piece) + GAP
        if head:
            following[at] = after
    if key is not None:
        yield _links_of(key, following, length, plain and after in (length, length - 1))


def _links_of(key: tuple, following: dict[int, int], length: int, plain: bool) -> pa.RecordBatch:
    leaves: dict[int, int | None] = {}
    for at in reversed(following):
        leaves[at] = following[at] if following[at] >= length else leaves.get(following[at])
    # A split without candidates still has to report its length.
    found = list(leaves.items()) or [(None, None)]
    columns = [[x] * len(found) for x in (*key[:2], length, plain)] + [list(c) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _LINKS.types, strict=True)], schema=_LINKS)


_LINKS = pa.schema(
    [
        ("file", pa.string()),
        ("split", pa.int64()),
        ("length", pa.int64()),
        ("plain", pa.bool_()),
        ("at", pa.int64()),
        ("leaves", pa.int64()),
    ]
)
_RECORDS = pa.schema(
    [
        ("file", pa.string()),
        ("split", pa.int64()),
        ("at", pa.int64()),
        ("head", pa.string()),
        ("http", pa.string()),
        ("missing", pa.int64()),
        ("content", pa.binary()),
    ]
)
BATCH_BYTES = 1 << 24


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records that the chain reaches in a split, and pieces of payloads cut by look-alikes.

    A record row has its head, the head of the HTTP response in it and the payload as far
    as this piece goes; ``missing`` counts the bytes still to come. A further piece of a
    cut payload has no head and starts with its separator.
    """
    rows: list[tuple] = []
    held = 0
    key, due = None, None
    for now, at, piece in _pieces(batches):
        if now != key:
            key, due = now, now[2]
        head = _head(piece, at == 0 and now[1] == 0) if at == due else None
        if head:
            start, length = head
            fields = piece[: start - 4].decode("utf-8", "replace")
            content, http = piece[start : start + length], None
            missing = length - len(content)
            if "application/http" in fields:
                http, _, content = content.partition(b"\r\n\r\n")
            rows.append((*now[:2], at, fields, http and http.decode("utf-8", "replace"), missing, content))
            due = at + start + length + 3 + GAP
        else:
            rows.append((*now[:2], at, None, None, None, SEPARATOR.encode() + piece))
        held += len(piece)
        if held > BATCH_BYTES:
            yield _record_batch(rows)
            rows, held = [], 0
    if rows:
        yield _record_batch(rows)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, _RECORDS.types, strict=True)], schema=_RECORDS
    )


def chain_entries(links: DataFrame) -> DataFrame:
    """Where the chain of true records enters each split: file, split, entry, plain.

    Every pass doubles how many splits a pointer spans, so a file of n splits takes
    about log2(n) passes.
    """
    order = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        links.groupBy("file", "split", "plain", "length")
        .agg(F.count("at").alias("candidates"))
        .withColumn("base", F.coalesce(F.sum("length").over(order), F.lit(0)))
    )
    placed = stored(
        links.where("at is not null")
        .join(splits.select("file", "split", "base"), ["file", "split"])
        .select("file", "split", "plain", F.col("at").alias("entry"), (F.col("base") + F.col("at")).alias("at"),
                (F.col("base") + F.col("leaves")).alias("to")),
        "record-links",
    )
    reached = placed.where("at = 0").select("file", "at")
    jumps = placed.where("to is not null").select("file", "at", "to")
    count = reached.count()
    while True:
        onward = reached.join(jumps, ["file", "at"]).select("file", F.col("to").alias("at"))
        true_starts = reached.union(onward).distinct().join(placed.select("file", "at"), ["file", "at"], "left_semi")
        reached = stored(true_starts, "reached-records")
        grown = reached.count()
        if grown == count:
            return placed.join(reached, ["file", "at"]).select("file", "split", "entry", "plain")
        count = grown
        further = jumps.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "jumps")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed WARC 1.x files below ``path``.

    Columns: record_id, record_type, url, refers_to, payload_digest (as the head declares
    them, null where it doesn't), payload_bytes and payload (binary). The payload of an
    HTTP response is its body; payload_bytes is then the length that the response
    declares, which a revisit keeps although its payload is empty. Record-like text
    inside a payload is part of that payload. A file that doesn't start with a record
    gives none; a damaged file gives the records before the damage.
    """
    pieces = spark.read.option("lineSep", SEPARATOR).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("piece"),
    )
    unknown = F.lit(None).cast("bigint").alias("entry")
    links = pieces.select("file", "split", unknown, "piece").mapInArrow(
        _split_links, "file string, split bigint, length bigint, plain boolean, at bigint, leaves bigint"
    )
    # One row per split of the archive, so this broadcast is about a millionth of the data.
    entries = F.broadcast(stored(chain_entries(stored(links, "record-candidates")), "split-entries"))
    placed = pieces.join(entries, ["file", "split"], "left")

    def records(of: DataFrame) -> DataFrame:
        return of.select("file", "split", "entry", "piece").mapInArrow(
            _split_records,
            "file string, split bigint, at bigint, head string, http string, missing bigint, content binary",
        )

    whole = records(placed.where("entry is not null")).where("missing = 0")
    has_cuts = F.col("entry").isNull() | (F.col("entry") > 0) | ~F.col("plain")
    cut = stored(records(placed.where(has_cuts)).where("missing is null or missing > 0"), "cut-payloads")
    return _with_fields(whole.select("head", "http", "content").unionByName(_mended(cut)))


def _mended(pieces: DataFrame) -> DataFrame:
    """Records whose payload look-alikes had cut: each takes the pieces up to its length."""
    is_head = F.col("head").isNotNull()
    so_far = Window.partitionBy("file").orderBy("split", "at").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(is_head, F.struct("split", "at")), ignorenulls=True).over(so_far)
    return (
        pieces.withColumn("owner", owner)
        .where("owner is not null")
        .groupBy("file", "owner")
        .agg(
            F.max("head").alias("head"),
            F.max("http").alias("http"),
            F.max(F.col("missing") + F.octet_length("content")).alias("length"),
            F.array_sort(F.collect_list(F.struct("split", "at", "content"))).alias("parts"),
        )
        .select(
            "head",
            "http",
            F.aggregate("parts", F.lit(b""), lambda done, x: F.concat(done, x["content"])).alias("content"),
            "length",
        )
        .select("head", "http", F.expr("substring(content, 1, int(length))").alias("content"))
    )


def _with_fields(records: DataFrame) -> DataFrame:
    def field(name: str, head: str = "head") -> Column:
        found = F.regexp_extract(head, rf"(?i)(?:\n|\A){name}:[ \t]*([^\r\n]*)", 1)
        return F.when(found != "", found)

    declared = F.expr("try_cast(declared as bigint)")
    return records.withColumn("declared", field("Content-Length", "http")).select(
        field("WARC-Record-ID").alias("record_id"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest").alias("payload_digest"),
        F.coalesce(declared, F.octet_length("content").cast("bigint")).alias("payload_bytes"),
        F.col("content").alias("payload"),
    )
