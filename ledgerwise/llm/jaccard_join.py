"""Exact self-join of texts on the Jaccard similarity of their word n-grams.

Two sets of sizes r and s with a similarity of p percent differ in at most
(100 - p) / (100 + p) x (r + s) elements. The join hashes all possible elements into
segments. If more segments are compared than two similar sets can differ in, some segment
holds the same elements in both, so equal segments find every similar pair and nothing is
left to chance.

- **Size bands.** The number of segments depends on the band of set sizes. A set is indexed
  in its own band and in those that larger partners may be in.
- **One-deletion neighbourhoods.** A segment can also be indexed without each of its elements
  in turn. It then finds partners that differ there by one element and counts for two.
- **Allocation by cost.** Each band weighs the keys a set writes against the chance matches
  they cause, which chooses the number of segments and whether neighbourhoods pay. Where
  segments are left over, a set leaves out its emptiest ones, as those match by chance.

Candidates are confirmed on full sets.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.similar_sets import describe_sets, linked_groups, recomputed_buckets, set_classes, text_rows
from ledgerwise.llm.tables import stored
from ledgerwise.llm.wordhash import mix64

BAND_GROWTH = 1.5
"""Set sizes at the top of a band over those at its bottom."""

SHARED = 0.1
"""Chance that an element of one text is also in an unrelated one, as common passages cause."""

MATCH_COST = 30
"""What a chance match costs, in keys written."""


def band_of(size: int) -> int:
    """The band of a set size."""
    return int(math.log(size) / math.log(BAND_GROWTH) + 1e-9)


def _left_out(segments: int, tolerance: int, size: int, percent: int) -> int:
    """Segments that a set may skip.

    Two similar sets that both skip as many as this still compare ``tolerance`` x segments
    that outnumber their differences.
    """
    return ((tolerance * segments - 1) * (100 + percent) - 2 * (100 - percent) * size) // (2 * tolerance * (100 + percent))


def _cost(segments: int, tolerance: int, size: int, percent: int) -> float:
    """Keys a set of this size writes, and its chance matches in keys, with evenly hashed elements."""
    mean = size / segments
    skipped, keys, matches, share = _left_out(segments, tolerance, size, percent), 0.0, 0.0, math.exp(-mean)
    for held in range(int(mean + 6 * math.sqrt(mean) + 6)):
        count = segments * share
        used = max(0.0, count - skipped)
        skipped = max(0.0, skipped - count)
        keys += used * (1 + held * (tolerance == 2))
        matches += used * (SHARED**held + (tolerance == 2) * 2 * held * SHARED ** max(held - 1, 0))
        share *= mean / (held + 1)
    return keys + MATCH_COST * matches


@lru_cache(maxsize=None)
def allocation(band: int, percent: int) -> tuple[int, int]:
    """The cheapest number of segments of a band and what each tolerates: 1 exact, 2 with neighbourhoods."""
    largest = math.ceil(BAND_GROWTH ** (band + 1))
    choices = []
    for tolerance in (1, 2):
        least = -(-(2 * (100 - percent) * largest + 100 + percent) // ((100 + percent) * tolerance))
        for segments in sorted({math.ceil(least * (1 + spare / 20)) for spare in range(21)}):
            choices.append((_cost(segments, tolerance, largest, percent), segments, tolerance))
    return min(choices)[1:]


def segment_keys(own: np.ndarray, percent: int) -> np.ndarray:
    """The buckets of one non-empty set of 64-bit hashes."""
    found = []
    for band in range(band_of(len(own)), band_of(len(own) * 100 // percent) + 1):
        segments, tolerance = allocation(band, percent)
        segment = ((own & np.uint64(0xFFFFFFFF)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=segments)
        values = mix64(own[order] + np.uint64(1))
        total = np.zeros(len(own) + 1, dtype=np.uint64)
        np.cumsum(values, out=total[1:])
        ends = np.cumsum(sizes)
        place = mix64((np.arange(segments) + (band << 32)).astype(np.uint64) + np.uint64(1))
        sums = total[ends] - total[ends - sizes] + place
        used = np.argsort(sizes, kind="stable")[_left_out(segments, tolerance, len(own), percent) :]
        found.append(sums[used])
        if tolerance == 2:
            is_used = np.zeros(segments, dtype=bool)
            is_used[used] = True
            inside = segment[order]
            found.append((sums[inside] - values)[is_used[inside]])
    return mix64(np.concatenate(found))


def similar_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest id it reaches over links.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity
    of at least ``percent``; no link is missed. Words are runs of characters other than white
    space (space and 0x09-0x0D), with A-Z lower-cased. A text of one to four words has its
    whole sequence as its one shingle. A null, empty or blank text has none and is its own
    group. Repeated rows with one id are one document of the first such text's group. Rows
    with a null id are left out. Other columns are not read.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100; lower similarities need more keys than a text has words")
    rows = text_rows(documents, doc_id, text)
    described = stored(describe_sets(rows).drop("keys"), "described-sets")
    classes = set_classes(described)
    # Most buckets hold one class. Only classes with a neighbour in their bucket go on.
    beside = Window.partitionBy("bucket").orderBy("class_id")
    has_neighbour = F.lag("class_id").over(beside).isNotNull() | F.lead("class_id").over(beside).isNotNull()
    keyed = recomputed_buckets(rows, described, classes, lambda own: segment_keys(own, percent))
    placed = stored(keyed.withColumn("shared", has_neighbour).where("shared").drop("shared"), "shared-buckets")
    members = stored(placed.join(classes.select("class_id"), "class_id", "left_semi"), "class-buckets")
    return linked_groups(rows, described, classes, members, percent)
