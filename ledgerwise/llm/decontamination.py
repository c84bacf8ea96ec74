"""Benchmark passages in training documents, found with spaced seeds.

A spaced seed is a fixed mask over consecutive words: words under its gaps are ignored,
so a seed still matches when those words were replaced. Seeds of the benchmark and of
the documents are joined by hash. Every hit fixes an alignment of one document with one
item, and the words along that alignment decide: an overlap is confirmed when some
``WINDOW`` consecutive words agree in all but ``SUBSTITUTIONS`` places.

Items shorter than a window are found as a whole: a document overlaps with one when it
holds the item's exact word sequence. Very short ones, which ordinary prose is full of, must
also fill a line or a sentence there. In scripts written without spaces between words,
every character counts as a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored
from ledgerwise.llm.wordhash import ALPHANUMERIC, locate_words, mix64, small_batches, string_buffers

WINDOW = 12
SUBSTITUTIONS = 2

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 2, 3, 5, 6), (0, 1, 4, 5, 6, 7))
"""Selected word positions. Whatever two words of a window are replaced, one mask misses both."""

BLOCK_BYTES = 32 << 20
"""Benchmark text compared at a time: bounds what a task holds besides its documents."""

FILTER_BITS = 22

LONE_WORDS = 6
"""Items of fewer words only match a whole line or sentence."""

_ENDS = np.isin(np.arange(256), list(b"\n\r.!?;"))


_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_WIDE_PUNCTUATION = (
    r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{3030}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)

_MAY_BE_UNSPACED = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])
"""First bytes, in UTF-8, of the characters of these scripts and of some others."""


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, each row's bounds, and whether a line or sentence begins with the word.

    Words are made of letters and digits; text of scripts without spaces is cut into
    characters. One more mark closes the last row.
    """
    raw, starts = string_buffers(texts)
    if _MAY_BE_UNSPACED[raw[starts[0] : starts[-1]]].any():
        texts = pc.replace_substring_regex(texts, r"[\x{3002}\x{FF01}\x{FF0E}\x{FF1B}\x{FF1F}\x{FF61}]", ".")
        texts = pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")
    words, bounds, places = locate_words(texts, ALPHANUMERIC)
    raw, _ = string_buffers(texts)
    begins = np.ones(len(words) + 1, dtype=bool)
    if len(words):
        ends = np.cumsum(_ENDS[raw[places[0] : places[-1] + 1]], dtype=np.int32)[places - places[0]]
        begins[1:-1] = ends[1:] > ends[:-1]
        begins[bounds] = True
    return words, bounds, begins


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the selected words at every position where the whole mask fits."""
    reach = len(words) - mask[-1]
    if reach <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(reach, len(mask) * 31 + mask[2] * 7 + mask[3], dtype=np.uint64)
    for place in mask:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words[place : place + reach]
    return mix64(total)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from every position where so many follow."""
    reach = max(len(words) - length + 1, 0)
    total = np.zeros(reach, dtype=np.uint64)
    for place in range(length):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words[place : place + reach]
    return mix64(total)


class _Seeds:
    """Seeds of one block of benchmark items, sorted by hash."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        self.items = np.array(item_ids, dtype=np.int64)
        self.words, self.bounds, _ = words_of(pa.array(texts, pa.string()))
        item_of = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.tables = []
        for mask in MASKS:
            own = seed_hashes(self.words, mask)
            at = np.arange(len(own))
            inside = item_of[at] == item_of[at + mask[-1]] if len(own) else np.zeros(0, bool)
            own, at = own[inside], at[inside]
            order = np.argsort(own, kind="stable")
            own, at = own[order], at[order]
            known = np.zeros(1 << FILTER_BITS, dtype=bool)
            known[own >> np.uint64(64 - FILTER_BITS)] = True
            self.tables.append((mask, own, at, item_of[at], known))
        self.short = []
        lengths = np.diff(self.bounds)
        for length in range(1, WINDOW):
            item = np.flatnonzero(lengths == length)
            if len(item):
                own = sequence_hashes(self.words, length)[self.bounds[item]]
                order = np.argsort(own, kind="stable")
                self.short.append((length, own[order], item[order]))

    def whole_matches(self, words: np.ndarray, bounds: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """(row, item, words) for every item shorter than a window that a row's text holds word for word."""
        found = set()
        for length, own, item in self.short:
            hashes = sequence_hashes(words, length)
            first = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
            place = np.flatnonzero(own[first] == hashes)
            row = np.searchsorted(bounds, place, side="right") - 1
            inside = place + length <= bounds[row + 1]
            if length < LONE_WORDS:
                inside &= begins[place] & begins[np.minimum(place + length, len(words))]
            place, row = place[inside], row[inside]
            # One place for each row and sequence is enough.
            _, once = np.unique(row * len(own) + first[place], return_index=True)
            for at, r in zip(place[once].tolist(), row[once].tolist(), strict=True):
                for i in item[first[at] : np.searchsorted(own, hashes[at], side="right")].tolist():
                    start = self.bounds[i]
                    if np.array_equal(self.words[start : start + length], words[at : at + length]):
                        found.add((r, int(self.items[i]), length))
        return found

    def matches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """(item, longest overlap in words) for every item that one text overlaps."""
        alignments = set()
        for mask, own, at, item, known in self.tables:
            found = seed_hashes(words, mask)
            likely = np.flatnonzero(known[found >> np.uint64(64 - FILTER_BITS)])
            low = np.searchsorted(own, found[likely], side="left")
            high = np.searchsorted(own, found[likely], side="right")
            for place, first, stop in zip(likely[high > low], low[high > low], high[high > low], strict=True):
                alignments.update(zip(item[first:stop].tolist(), (at[first:stop] - place).tolist(), strict=True))
        best: dict[int, int] = {}
        for item, shift in alignments:
            start, stop = self.bounds[item], self.bounds[item + 1]
            low, high = max(start, shift), min(stop, len(words) + shift)
            length = overlap_words(self.words[low:high] == words[low - shift : high - shift])
            if length > best.get(item, 0):
                best[item] = length
        return [(int(self.items[item]), length) for item, length in sorted(best.items())]


def overlap_words(same: np.ndarray) -> int:
    """Words covered by windows that agree in all but ``SUBSTITUTIONS`` places; 0 without any."""
    if len(same) < WINDOW:
        return 0
    total = np.concatenate([[0], np.cumsum(same)])
    good = np.flatnonzero(total[WINDOW:] - total[:-WINDOW] >= WINDOW - SUBSTITUTIONS)
    if not len(good):
        return 0
    return int(np.minimum(np.diff(good), WINDOW).sum()) + WINDOW


def benchmark_overlaps(
    documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Confirmed overlaps: doc_id, item_id, words (of the document that the overlap covers).

    ``benchmark`` has item_id and text. Words are runs of letters, digits and non-ASCII
    characters; A-Z count as a-z; characters of scripts without spaces are words of their
    own. Items with equal texts are reported under the smallest id. Items of fewer than
    ``WINDOW`` words must occur word for word, and those of fewer than ``LONE_WORDS`` as a
    whole line or sentence; ``words`` tells how long they are. Null texts and those without words overlap with nothing. Rows with a
    null id are left out, repeated rows are reported once, other columns are not read.

    The items go to the tasks in blocks of about ``BLOCK_BYTES``; each block is one pass
    over the documents, which are never shuffled.
    """
    items = stored(
        benchmark.where("item_id is not null and text is not null")
        .groupBy("text")
        .agg(F.min(F.col("item_id").cast("bigint")).alias("item_id")),
        "benchmark-items",
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    rows = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    passes = [_one_pass(rows, items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == n)) for n in range(blocks)]
    found = passes[0]
    for more in passes[1:]:
        found = found.unionByName(more)
    return found.groupBy("doc_id", "item_id").agg(F.max("words").alias("words"))


def _one_pass(rows: DataFrame, block: DataFrame) -> DataFrame:
    chosen = block.orderBy("item_id").collect()
    shared = rows.sparkSession.sparkContext.broadcast(([r["item_id"] for r in chosen], [r["text"] for r in chosen]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _Seeds(*shared.value)
        for batch in small_batches(batches):
            words, bounds, begins = words_of(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            found = [(ids[row], item, length) for row, item, length in seeds.whole_matches(words, bounds, begins)]
            found += [
                (own, *match)
                for own, start, stop in zip(ids, bounds[:-1], bounds[1:], strict=True)
                if stop - start >= WINDOW
                for match in seeds.matches(words[start:stop])
            ]
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "words"]
            )

    return rows.mapInArrow(compare, "doc_id bigint, item_id bigint, words bigint")


def contamination(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, contaminated, n_items, item_id (longest overlap) and words.

    See ``benchmark_overlaps``. item_id and words are null for clean documents.
    """
    found = (
        benchmark_overlaps(documents, benchmark, doc_id, text)
        .groupBy("doc_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.max_by("item_id", F.struct("words", -F.col("item_id"))).alias("item_id"),
            F.max("words").alias("words"),
        )
    )
    ids = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("bigint").alias("doc_id"))
    return ids.join(found, "doc_id", "left").select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "item_id",
        "words",
    )
