"""Word and shingle hashes of whole texts, computed on the bytes of Arrow string columns.

By default a word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Separators are single bytes in UTF-8, so
words can be cut without decoding. Each word gets a 64-bit hash: a polynomial of its bytes,
taken from one running sum over the text, then mixed. Everything here is a pure
function of the text, so a recomputed task gives the same hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 16
"""Bytes hashed at a time: bounds memory and keeps the arrays in the processor's cache."""

SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

NOT_SPACE = np.ones(256, dtype=bool)
"""Bytes of words that white space separates."""
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
"""Bytes of words that ASCII punctuation separates too."""

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_folded = np.arange(256, dtype=np.uint64)
_folded[65:91] += np.uint64(32)
_BYTE_VALUES = mix64(_folded + np.uint64(1))


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        for name, base in (("_powers", _BASE), ("_inverse_powers", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start, plus the last end."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    starts = np.frombuffer(offsets, dtype=kind, count=len(texts) + 1 + texts.offset)[texts.offset :]
    starts = starts.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, starts


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``SLICE_BYTES`` of text, or of one longer text.

    Word hashes take several times the room of the text, so whole batches would need
    hundreds of megabytes in every worker.
    """
    for batch in batches:
        _, starts = string_buffers(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(starts, starts[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def _pieces(raw: np.ndarray, starts: np.ndarray, is_word: np.ndarray):
    """Byte ranges that end where a text or a word ends."""
    at, last = int(starts[0]), int(starts[-1])
    while at < last:
        end = min(at + PIECE_BYTES, last)
        if end < last:
            row_end = int(starts[np.searchsorted(starts, end, side="right") - 1])
            if row_end > at:
                end = row_end
            else:
                limit = int(starts[np.searchsorted(starts, at, side="right")])
                end = min(end, limit)
                gaps = np.flatnonzero(~is_word[raw[at:end]])
                while not len(gaps) and end < limit:
                    end = min(end + PIECE_BYTES, limit)
                    gaps = np.flatnonzero(~is_word[raw[at:end]])
                if end < limit:
                    end = at + int(gaps[-1]) + 1
        yield at, end
        at = end


def hash_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, row after row, and each row's first word index plus the total.

    A-Z count as a-z; every other character stays as it is. ``is_word`` marks the bytes
    that words are made of.
    """
    return locate_words(texts, is_word)[:2]


def locate_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``hash_words`` gives, and where each word starts in the bytes of ``string_buffers``."""
    raw, starts = string_buffers(texts)
    hashes, places = [], []
    for at, end in _pieces(raw, starts, is_word):
        part = raw[at:end]
        inside = is_word[part]
        rows = starts[np.searchsorted(starts, at, side="right") : np.searchsorted(starts, end)] - at
        change = np.empty(len(part) + 1, dtype=bool)
        change[0], change[-1] = inside[0], inside[-1]
        np.not_equal(inside[1:], inside[:-1], out=change[1:-1])
        edges = np.flatnonzero(change)
        first, stop = edges[0::2], edges[1::2]
        rows = rows[(rows > 0) & (rows < len(part))]
        cut = np.unique(rows[inside[rows] & inside[rows - 1]])
        if len(cut):
            first, stop = np.sort(np.concatenate([first, cut])), np.sort(np.concatenate([stop, cut]))
        if not len(first):
            continue
        _grow_powers(len(part) + 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _powers[: len(part)], out=total[1:])
        hashes.append(mix64((total[stop] - total[first]) * _inverse_powers[first]))
        places.append(first + at)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64), np.zeros(0, np.int64)
    at = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(at, starts), at


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word sequence, row after row, and each row's bounds.

    A row with fewer words gives its whole sequence as one shingle; a row without words
    gives none.
    """
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    counts = np.diff(bounds)
    ends = np.repeat(bounds[1:], counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), dtype=np.uint64)
    for step in range(size):
        factor = np.uint64(pow(_BASE, 2 * step + 1, 1 << 64))
        reach = len(words) - step
        if reach <= 0:
            break
        total[:reach] += np.where(place[:reach] + step < ends[:reach], words[step:], np.uint64(0)) * factor
    keep = place - np.repeat(bounds[:-1], counts) < np.maximum(np.repeat(counts, counts) - size + 1, 1)
    sizes = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    return mix64(total[keep]), np.concatenate([[0], np.cumsum(sizes)])
