"""Interleaving sources so that every stretch of the training order has the target mix.

Each source is cut into blocks of equal size, and the order hands out one slot per
block. A source with weight w out of a total of W gets its k-th block released at slot
k * W / w and due by slot (k + 1) * W / w. In every slot the released block with the
earliest deadline goes next, which keeps each source less than one block away from its
exact share at any point. With whole-number weights the slots repeat after W of them, so
one period describes an order of any length. The period is long enough for the smallest
share to be kept when it is rounded to whole slots.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored

PERIOD = 1000
"""Slots of a period at least."""

LEAST_WEIGHT = 20
"""Slots a period has for the smallest share: rounding then changes no share by more than a fortieth."""

LONGEST_PERIOD = 1 << 20
"""Bounds the driver's work when shares lie very far apart."""

BLOCK_BYTES = 1 << 20
SECTIONS = 4096
"""Parts of a source, by hash, whose sizes are summed separately, so that no source is one task's work."""


def one_period(weights: Mapping[str, int]) -> list[tuple[str, int]]:
    """Slot by slot: the source served and which of its blocks in the period it is."""
    total = sum(w for w in weights.values() if w > 0)
    waiting = [(0, name, 0) for name, weight in sorted(weights.items()) if weight > 0]
    heapq.heapify(waiting)
    released: list[tuple[int, str, int]] = []
    order = []
    for slot in range(total):
        while waiting and waiting[0][0] <= slot:
            _, name, block = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(block + 1) * total // weights[name]), name, block))
        _, name, block = heapq.heappop(released)
        order.append((name, block))
        if block + 1 < weights[name]:
            heapq.heappush(waiting, ((block + 1) * total // weights[name], name, block + 1))
    return order


def whole_weights(shares: Mapping[str, float], period: int = PERIOD) -> dict[str, int]:
    """Shares as whole numbers in proportion, ``period`` or more in total.

    The smallest positive share gets at least ``LEAST_WEIGHT``. Only where that takes more
    than ``LONGEST_PERIOD`` slots (and ``LEAST_WEIGHT`` per source) are the smallest shares
    rounded further, to 1 at least; all of them together then take a twentieth at most.
    """
    total = sum(x for x in shares.values() if x > 0)
    smallest = min((x for x in shares.values() if x > 0), default=1)
    longest = max(LONGEST_PERIOD, LEAST_WEIGHT * len(shares))
    period = max(period, min(math.ceil(LEAST_WEIGHT * total / smallest), longest))
    return {name: max(1, round(period * x / total)) for name, x in shares.items() if x > 0}


def balanced_weights(documents: DataFrame, exponent: float = 0.5, period: int = PERIOD) -> dict[str, int]:
    """Weights that follow each source's size in bytes to the power ``exponent``.

    1 keeps the sources' own proportions, 0 treats all alike; between them large sources
    are damped. One number per source reaches the driver.
    """
    sizes = _sized(documents).groupBy("source").agg(F.sum("bytes").alias("bytes")).collect()
    return whole_weights({r["source"]: max(1, r["bytes"]) ** exponent for r in sizes}, period)


def _sized(documents: DataFrame) -> DataFrame:
    return documents.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("source", F.lit("")).alias("source"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def mix_sources(
    documents: DataFrame, weights: Mapping[str, int], block_bytes: int = BLOCK_BYTES, seed: int = 0
) -> DataFrame:
    """The training order: per document doc_id, source, bytes, block, slot and place.

    ``documents`` has doc_id, source and text; ``weights`` a whole number per source.
    Sorting by slot and place gives the order. Within a source documents are shuffled by
    a hash of their id and ``seed``; ``place`` is the number of bytes of the source before
    one, and a document belongs to the block in which it starts. Every document appears
    once: when a source has run out, its later slots stay empty and the others go on in
    their proportions. A source without a weight (or with 0) has null slots and comes last.
    A null source is the source ''; null and empty texts have 0 bytes; rows
    with a null id are left out; repeated rows are placed side by side. Other columns
    are not read.
    """
    spark = documents.sparkSession
    rows = _sized(documents).withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    rows = stored(rows.withColumn("section", F.pmod(F.shiftright("key", 40), F.lit(SECTIONS))), "document-sizes")
    earlier = Window.partitionBy("source").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    sections = (
        rows.groupBy("source", "section")
        .agg(F.sum("bytes").alias("size"))
        .select("source", "section", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    )
    inside = Window.partitionBy("source", "section").orderBy("key", "doc_id", "bytes")
    before = F.coalesce(F.sum("bytes").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (
        rows.withColumn("before", before)
        .join(sections, ["source", "section"])
        .withColumn("place", F.col("start") + F.col("before"))
        .withColumn("block", F.floor(F.col("place") / block_bytes).cast("bigint"))
    )
    slots: dict[str, list[int]] = {}
    for slot, (name, _) in enumerate(one_period(weights)):
        slots.setdefault(name, []).append(slot)
    # One number per slot of a period: its size is set by the weights, not by the data.
    period = F.broadcast(spark.createDataFrame(list(slots.items()), "source string, slots array<bigint>"))
    per_period = F.size("slots").cast("bigint")
    first = F.get("slots", F.pmod("block", per_period).cast("int"))
    slot = F.floor(F.col("block") / per_period) * sum(map(len, slots.values())) + first
    return placed.join(period, "source", "left").select("doc_id", "source", "bytes", "block", slot.alias("slot"), "place")
