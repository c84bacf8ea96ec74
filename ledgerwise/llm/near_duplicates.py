"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard confirmation.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75; a group is whatever links connect.

One permutation scrambles the shingles, a second one, shifted circularly by k, gives
signature coordinate k. Two permutations thus make the whole signature. Bands of a few
coordinates put similar documents into common buckets, and those that share one are
compared on their full sets (see ``similar_sets``).

The number of coordinates in a band follows from the similarity asked for, so that a pair
right at the threshold shares no bucket with a probability below ``MISSED``. At 75 percent
these are 32 bands of 4, and 5 in a million; closer pairs are missed far less often.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.similar_sets import class_buckets, describe_sets, linked_groups, set_classes, text_rows
from ledgerwise.llm.tables import passing, stored
from ledgerwise.llm.wordhash import mix64

COORDINATES = 128

MISSED = 1e-5
"""Highest chance that a pair right at the threshold shares no bucket."""

_SHIFTS = np.arange(COORDINATES, dtype=np.uint32)[:, None]


def band_rows(percent: int) -> int:
    """The most coordinates a band may have for pairs of this similarity to be found."""
    rows = [r for r in (8, 4, 2, 1) if (1 - (percent / 100) ** r) ** (COORDINATES // r) <= MISSED]
    if not rows:
        raise ValueError(f"{COORDINATES} coordinates don't reliably find pairs of {percent} percent")
    return rows[0]


def _second_permutation(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit integers, worked in place."""
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(15)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signature(shingle_set: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of one non-empty set of 64-bit shingle hashes.

    The shingle hash is already scrambled: its upper half is the first permutation's
    value. Coordinate k is the minimum of the second permutation at (value - k).
    """
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 512):
        shifted = values[None, at : at + 512] - _SHIFTS
        np.minimum(least, _second_permutation(shifted).min(axis=1), out=least)
    return least


def band_keys(coordinates: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit key per band of ``size`` coordinates, different from band to band."""
    rows = coordinates.reshape(-1, size).astype(np.uint64)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix64(key ^ column)
    return key


def near_duplicate_groups(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75
) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest id reachable over links, the document itself included;
    kept marks that document. Words are runs of characters other than white space
    (space and 0x09-0x0D), with A-Z lower-cased. A text of one to four words has its
    whole sequence as its one shingle. A null, empty or blank text has none and is its
    own group. Repeated rows with one id are one document of the first such text's
    group. Rows with a null id are left out. Other columns are not read.
    """
    size = band_rows(percent)
    rows = text_rows(documents, doc_id, text)
    with passing(describe_sets(rows, lambda own: band_keys(signature(own), size)), "set-keys") as keyed:
        described = stored(keyed.drop("keys"), "described-sets")
        classes = set_classes(described)
        members = stored(class_buckets(keyed, classes), "band-members")
    return linked_groups(rows, described, classes, members, percent).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )
