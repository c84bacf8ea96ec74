"""How quality filters interact: what each removes, alone and in every order.

Every document is reduced to five marks, one per filter it fails. Counting the marks
gives each part of the corpus a 2x2x2x2x2 table, and every question about an order of
filters is a contraction of that table: along each axis take the documents that pass, the
ones that fail, or all. Only those tables are contracted, never documents, so auditing all
120 orders costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tables import attach_by_key, stored

FILTERS = "ABCDE"
"""A: too short. B: repetitive words. C: too many capitals. D: markup signs. E: text seen before."""

ORDERS = ["".join(p) for p in permutations(FILTERS)]

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)

PARTS_AT_ONCE = 100
"""Parts audited together: bounds a task's memory however many sources there are."""

AUDIT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def text_marks(text: Column) -> list[Column]:
    """Whether a text fails filters A to D, which need nothing but the text."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("bigint") > 5 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and pattern of failed filters, and how many are labelled good or toxic.

    ``pattern`` has one bit per filter, A's the highest. A document fails E when an
    identical text has a smaller id anywhere in the table.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bits = sum(
        (F.when(mark, 1 << (len(FILTERS) - 1 - at)).otherwise(0) for at, mark in enumerate(text_marks(text))), F.lit(0)
    )
    marked = stored(
        documents.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            bits.alias("bits"),
        ),
        "filter-marks",
    )
    texts = marked.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    repeated = attach_by_key(marked, texts.where("copies > 1"), "digest", "copies", marked.count())
    later = repeated.where("doc_id > first_id").select("doc_id", "part", "bits")
    judged = labels.groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )

    def counted(rows: DataFrame) -> DataFrame:
        known = rows.join(judged, "doc_id", "left")
        return known.groupBy("part", "bits").agg(
            F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
        )

    # All documents count as passing E at first; those that fail it then move to the other half of the table.
    sizes = ("n", "good", "toxic")
    seen_before = counted(later)
    moved = seen_before.select("part", (F.col("bits") + 1).alias("bits"), *sizes)
    taken = seen_before.select("part", "bits", *[(-F.col(c)).alias(c) for c in sizes])
    return (
        counted(marked)
        .unionByName(moved)
        .unionByName(taken)
        .groupBy("part", F.col("bits").alias("pattern"))
        .agg(*[F.sum(c).alias(c) for c in sizes])
    )


def contract(tables: np.ndarray, chosen: list[list[tuple[int, int]]]) -> np.ndarray:
    """Counts of shape (parts, kinds, choices) from tables of shape (parts, kinds, 2, 2, 2, 2, 2).

    Each choice says for every filter whether passing, failing or all documents count.
    """
    a, b, c, d, e = np.array(chosen, dtype=np.int64).transpose(1, 0, 2)
    return np.einsum("pkabcde,sa,sb,sc,sd,se->pks", tables, a, b, c, d, e, optimize=True)


def _choices(earlier: tuple[int, int], own: tuple[int, int], later: tuple[int, int]) -> list[list[tuple[int, int]]]:
    """For each order and step, what to take along the axes before, at and after the step's filter."""
    found = []
    for order in ORDERS:
        for step, name in enumerate(order):
            place = [order.index(f) for f in FILTERS]
            found.append([own if f == name else earlier if place[i] < step else later for i, f in enumerate(FILTERS)])
    return found


def audit(tables: np.ndarray) -> dict[str, np.ndarray]:
    """Every count of the audit as an array of shape (parts, orders x steps)."""
    removed = contract(tables, _choices(PASS, FAIL, ALL))
    failing = contract(tables[:, :1], _choices(ALL, FAIL, ALL))[:, 0]
    names = np.array([FILTERS.index(name) for order in ORDERS for name in order])
    in_any_order = np.stack([removed[:, 0, names == f].sum(axis=1) for f in range(len(FILTERS))], axis=1)
    return {
        "kept": contract(tables[:, :1], _choices(PASS, PASS, ALL))[:, 0],
        "removed": removed[:, 0],
        "redundant": failing - removed[:, 0],
        "unique_fails": contract(tables[:, :1], _choices(PASS, FAIL, PASS))[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": in_any_order[:, names],
    }


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    steps = len(ORDERS) * len(FILTERS)
    for batch in (b.slice(at, PARTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, PARTS_AT_ONCE)):
        parts = batch.column("part").to_pylist()
        tables = np.zeros((len(parts), 3, 1 << len(FILTERS)), dtype=np.int64)
        for at, cells in enumerate(batch.column("cells").to_pylist()):
            for cell in cells:
                tables[at, :, cell["pattern"]] = cell["n"], cell["good"], cell["toxic"]
        found = audit(tables.reshape(len(parts), 3, 2, 2, 2, 2, 2))
        columns = {
            "part": np.repeat(np.array(parts, dtype=object), steps),
            "filter_order": np.tile(np.repeat(ORDERS, len(FILTERS)), len(parts)),
            "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(parts) * len(ORDERS)),
        }
        yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()} | {k: pa.array(v.ravel()) for k, v in found.items()})


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with what the step's filter does there.

    ``part`` is the document's source. ``kept`` and ``removed`` count documents after and at
    the step, ``redundant`` those that fail its filter but had gone before, ``unique_fails``
    those that fail nothing else, ``good_lost`` and ``toxic_lost`` the labelled ones among
    the removed, and ``shapley`` what the filter removes summed over all 120 orders (a 120th
    of it is the filter's fair share).

    A null text counts as empty and a null source as ''. A null id never fails E, and
    repeated rows with one id are no copies of each other. Labels with several rows for an
    id count when any says so. Parts without documents have no rows, so an empty table gives
    none. Other columns are not read.
    """
    counts = failure_counts(documents.select("doc_id", "source", F.col("text").cast("string").alias("text")), labels)
    tables = counts.groupBy("part").agg(F.collect_list(F.struct("pattern", "n", "good", "toxic")).alias("cells"))
    return tables.mapInArrow(_audited, AUDIT)
