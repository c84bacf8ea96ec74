"""Token counts by greedy longest match, in time linear in the text.

A word is split by taking the longest vocabulary entry it starts with, again and again.
Done naively this rereads characters. The automaton here walks each word once: a trie of
the vocabulary, where every node knows how many pieces can be closed when the walk
cannot go on (``closed``) and from which node it then continues (``resume``). Pieces are
only counted, never built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = 256
"""Symbol after a word's last byte, so entries that only end a word are told apart."""

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 40


@dataclass(frozen=True)
class LongestMatchCounter:
    """Counts the pieces of a word; built by ``from_entries``."""

    children: list[dict[int, int]]
    closed: list[int]
    resume: list[int]

    @classmethod
    def from_entries(cls, entries: list[tuple[int, ...]]) -> LongestMatchCounter:
        """Automaton for entries given as symbols; every byte counts as an entry, and a word end left alone as none."""
        children: list[dict[int, int]] = [{}]
        is_entry = [False]
        for entry in [*entries, *((s,) for s in range(WORD_END + 1))]:
            node = 0
            for symbol in entry:
                if symbol not in children[node]:
                    children[node][symbol] = len(children)
                    children.append({})
                    is_entry.append(False)
                node = children[node][symbol]
            if node:
                is_entry[node] = True
        closed, resume = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            following = []
            for parent in level:
                for symbol, node in children[parent].items():
                    following.append(node)
                    if is_entry[node]:
                        closed[node] = int(parent > 0 or symbol != WORD_END)
                        continue
                    count, at = closed[parent], resume[parent]
                    while symbol not in children[at]:
                        count, at = count + closed[at], resume[at]
                    closed[node], resume[node] = count, children[at][symbol]
            level = following
        return cls(children, closed, resume)

    def count(self, symbols) -> int:
        """Number of greedy longest-match pieces of a sequence of symbols."""
        children, closed, resume = self.children, self.closed, self.resume
        at = total = 0
        for symbol in symbols:
            while symbol not in children[at]:
                total += closed[at]
                at = resume[at]
            at = children[at][symbol]
        while at:
            total += closed[at]
            at = resume[at]
        return total


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for the 256 bytes.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from code 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> list[tuple[int, ...]]:
    """Entries of a tokenizer JSON file with byte-level characters and ``</w>`` word ends.

    Special tokens, which the file lists apart, are no entries.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content.get("added_tokens", [])}
    alphabet = byte_alphabet()
    entries = []
    for token in content["model"]["vocab"]:
        body = token.removesuffix("</w>")
        if token not in special and all(c in alphabet for c in body):
            entries.append((*(alphabet[c] for c in body), *([WORD_END] if body != token else [])))
    return entries


def count_tokens(
    documents: DataFrame, vocabulary: list[tuple[int, ...]], doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: doc_id, n_words and n_tokens of the whole, lower-cased text.

    White space separates words and is not counted. A word's end is part of its last
    piece where the vocabulary has such an entry, and else no piece of its own. A null
    or empty text has no words and no tokens. Other columns are not read. The automaton
    is broadcast; its size is that of the vocabulary.
    """
    shared = documents.sparkSession.sparkContext.broadcast(LongestMatchCounter.from_entries(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        known: dict[str, int] = {}
        for batch in batches:
            words, tokens = [], []
            for own in batch.column("text"):
                n_words = n_tokens = 0
                for match in WORDS.finditer((own.as_py() or "").lower()):
                    word = match.group()
                    pieces = known.get(word)
                    if pieces is None:
                        pieces = automaton.count([*word.encode("utf-8", "replace"), WORD_END])
                        if len(word) <= CACHED_LENGTH:
                            if len(known) >= CACHED_WORDS:
                                known.clear()
                            known[word] = pieces
                    n_words += 1
                    n_tokens += pieces
                words.append(n_words)
                tokens.append(n_tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    rows = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id bigint, n_words bigint, n_tokens bigint")
