"""A prefix trie over conversations: what they share, and what sharing it would save.

A conversation is a sequence of turns, stored as one binary string of fixed-width records
(a digest of role and text, then the text's length in bytes). Strings with a common prefix
are neighbours once sorted, and the number of records two neighbours share is the depth at
which their branches meet.

1. Equal conversations become one string with a count.
2. The strings are sorted over partitions. Within one, a union-find joins neighbours in
   descending order of shared depth. Every merge creates a branching node; the stretch below
   it, where nothing branches, is filled with one node per turn.
3. Only nodes on a partition's two outer edges can go on in the partitions beside it. All
   other subtrees are final and stay where they are. The outer nodes hold sums over their
   part of the subtree, named by a digest of the prefix, so adding them up merges the forests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored

RECORD = 24
"""Bytes of one turn in a conversation's string: 16 of digest, 8 of text length."""

SHARED_TURNS = 8
"""The longest opening that a conversation takes from the first one of its family."""

NODES = (
    "name binary, parent_name binary, parent_conv_id bigint, conv_id bigint, depth bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_at bigint"
)


def branched_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations regrown from shared openings: conv_id, place, role and text of each turn.

    Ids that differ only in what remains after division by five are a family. Conversation c
    takes the first h turns of its family's first member, h being the CRC-32 of c's decimal
    digits modulo 9, and goes on with its own turns after its h-th. One more row per
    conversation has no place, so that those left without turns are still known. Turns are
    ordered by ``turn``, those without a number first, then by role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = stored(
        conversations.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            "turn",
            F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        )
        .where("conv_id is not null")
        .select("conv_id", F.row_number().over(by_turn).alias("place"), "role", "text"),
        "numbered-turns",
    )
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (SHARED_TURNS + 1)
    ids = turns.where("place = 1").select("conv_id", taken.alias("taken"), (F.col("conv_id") - F.col("conv_id") % 5).alias("first"))
    openings = turns.where(F.col("place") <= SHARED_TURNS).withColumnRenamed("conv_id", "first")
    opened = ids.join(openings, "first").where("place <= taken").select("conv_id", "place", "role", "text")
    own = turns.where(F.col("place") > taken)
    nothing = ids.select("conv_id", F.lit(None).cast("int").alias("place"), F.lit("").alias("role"), F.lit("").alias("text"))
    return opened.unionByName(own).unionByName(nothing)


def _strings(turns: DataFrame) -> DataFrame:
    """conv_id and the conversation's records in order; nothing but 24 bytes of each turn is gathered."""
    width = F.octet_length("text")
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")))
    record = F.concat(digest, F.unhex(F.lpad(F.hex(width.cast("bigint")), 16, "0")))
    placed = F.when(F.col("place").isNotNull(), F.struct("place", record.alias("record")))
    in_order = F.array_sort(F.collect_list(placed))
    joined = F.unhex(F.array_join(F.transform(in_order, lambda x: F.hex(x["record"])), ""))
    return turns.groupBy("conv_id").agg(joined.alias("turns"))


def _same_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per digest, from rows sorted by digest and id: smallest id, number of ids and their joint hash."""
    name, ends, first, n = None, None, 0, 0

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": [first], "n": [n], "ends_sha256": [ends.hexdigest()]})

    for batch in batches:
        names, ids = batch.column("digest").to_pylist(), batch.column("conv_id").to_pylist()
        at = 0
        while at < len(ids):
            end = at + 1
            while end < len(ids) and names[end] == names[at]:
                end += 1
            text = ",".join(map(str, ids[at:end])).encode()
            if names[at] == name:
                ends.update(b"," + text)
            else:
                if name is not None:
                    yield closed()
                name, ends, first, n = names[at], hashlib.sha256(text), ids[at], 0
            n += end - at
            at = end
    if name is not None:
        yield closed()


def shared_records(a: bytes, b: bytes) -> int:
    """How many whole records two strings have in common at their start."""
    low, high = 0, min(len(a), len(b)) // RECORD
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * RECORD : middle * RECORD] == b[low * RECORD : middle * RECORD]:
            low = middle
        else:
            high = middle - 1
    return low


class _Branch:
    """The topmost node so far of a joined run of neighbours, and the final nodes right below it."""

    __slots__ = ("depth", "first", "last", "conv_id", "n", "children", "leaves", "saved", "ends_at", "waiting")

    def __init__(self, depth: int, at: int, conv_id: int, n: int, leaf: bool):
        self.depth, self.first, self.last, self.conv_id, self.n = depth, at, at, conv_id, n
        self.children, self.leaves, self.saved, self.ends_at = 0, int(leaf), 0, conv_id
        self.waiting: list[int] = []


class _Forest:
    """The nodes that one partition's sorted strings have in common with each other."""

    def __init__(self, strings: list[bytes], conv_ids: list[int], counts: list[int], before: bytes | None, after: bytes | None):
        self.strings = strings
        self.left = -1 if before is None else shared_records(before, strings[0])
        self.right = -1 if after is None else shared_records(strings[-1], after)
        self.columns: dict[str, list] = {part.split()[0]: [] for part in NODES.split(", ")}
        last = len(strings) - 1
        links = [shared_records(strings[i], strings[i + 1]) for i in range(last)]
        ends = [len(s) // RECORD for s in strings]
        tops = [
            _Branch(ends[i], i, conv_ids[i], counts[i], (links[i] if i < last else self.right) < ends[i])
            for i in range(last + 1)
        ]
        for top in tops:
            self._weigh(top)
        parent = list(range(last + 1))

        def find(i: int) -> int:
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for i in sorted(range(last), key=lambda i: -links[i]):
            a, b = find(i), find(i + 1)
            tops[a] = self._merged(self._raised(tops[a], links[i]), self._raised(tops[b], links[i]))
            parent[b] = a
        root = self._raised(tops[find(0)], 0)
        self._emit(root)

    def _begins_here(self, top: _Branch) -> bool:
        return top.first > 0 or top.depth > self.left

    def _weigh(self, top: _Branch) -> None:
        """Add the node's own saving: its last text once for each conversation but the first."""
        if top.depth:
            record = self.strings[top.first][(top.depth - 1) * RECORD : top.depth * RECORD]
            top.saved += (top.n - self._begins_here(top)) * int.from_bytes(record[16:], "big")

    def _raised(self, top: _Branch, depth: int) -> _Branch:
        """The branch seen from ``depth``: one more node for every turn on the way up."""
        while top.depth > depth:
            above = _Branch(top.depth - 1, top.first, top.conv_id, top.n, False)
            above.last, above.leaves, above.saved, above.ends_at = top.last, top.leaves, top.saved, None
            above.children = int(self._begins_here(top))
            above.waiting = [self._emit(top)]
            self._weigh(above)
            top = above
        return top

    def _merged(self, a: _Branch, b: _Branch) -> _Branch:
        """Two neighbouring parts of one node as one: what they have in common counts once."""
        own = 0
        if a.depth:
            own = int.from_bytes(self.strings[a.first][a.depth * RECORD - 8 : a.depth * RECORD], "big")
        a.last, a.conv_id, a.n = b.last, min(a.conv_id, b.conv_id), a.n + b.n
        a.children, a.leaves = a.children + b.children, a.leaves + b.leaves
        # b counted as beginning a node of its own, which it doesn't.
        a.saved += b.saved + own
        a.ends_at = b.ends_at if a.ends_at is None else a.ends_at
        if len(a.waiting) < len(b.waiting):
            a.waiting, b.waiting = b.waiting, a.waiting
        a.waiting.extend(b.waiting)
        return a

    def _is_open(self, top: _Branch) -> bool:
        """Whether the node goes on in a partition beside this one."""
        at_left = top.first == 0 and top.depth <= self.left
        return at_left or (top.last == len(self.strings) - 1 and top.depth <= self.right)

    def _name(self, top: _Branch) -> bytes:
        return hashlib.sha256(self.strings[top.first][: top.depth * RECORD]).digest()

    def _emit(self, top: _Branch) -> int:
        """Write the node down; its parent's id follows once the parent is complete."""
        add = self.columns
        is_open = self._is_open(top)
        name = self._name(top) if is_open else None
        add["name"].append(name)
        add["depth"].append(top.depth)
        for key, value in (
            ("conv_id", top.conv_id), ("n_convs", top.n), ("n_children", top.children), ("n_leaves", top.leaves),
            ("saved_tokens", top.saved), ("ends_at", top.ends_at), ("parent_name", None), ("parent_conv_id", None),
        ):
            add[key].append(value)
        for child in top.waiting:
            if is_open:
                add["parent_name"][child] = name
            else:
                add["parent_conv_id"][child] = top.conv_id
        return len(add["depth"]) - 1


def _forest(table: pa.Table) -> pa.Table:
    table = table.sort_by([("turns", "ascending")])
    side = table.column("side").to_pylist()
    strings = table.column("turns").to_pylist()
    own = [i for i, s in enumerate(side) if s == 0]
    column = lambda name: [table.column(name)[i].as_py() for i in own]
    before, after = (next((strings[i] for i, s in enumerate(side) if s == way), None) for way in (-1, 1))
    forest = _Forest([strings[i] for i in own], column("conv_id"), column("n"), before, after)
    kinds = {"name": pa.binary(), "parent_name": pa.binary()}
    return pa.table({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in forest.columns.items()})


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id, place, role and text; a row without a place only says that the
    conversation exists. Columns: conv_id (the smallest of those that start this way), depth
    in turns, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless
    nodes of the subtree), saved_tokens (bytes of text not stored twice if the subtree's turns
    were stored once each) and ends_sha256, the hash of the comma-joined ids that end here.

    Null role and text count as empty. Repeated turns are turns like any other. An empty
    table gives no rows. One conversation may have up to about 80 million turns.
    """
    whole = stored(_strings(turns), "conversation-strings")
    by_text = whole.select(F.unhex(F.sha2("turns", 256)).alias("digest"), "conv_id").repartition("digest")
    ends = stored(
        by_text.sortWithinPartitions("digest", "conv_id").mapInArrow(_same_ends, "conv_id bigint, n bigint, ends_sha256 string"),
        "conversation-ends",
    )
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        whole.join(ends.select("conv_id", "n"), "conv_id")
        .repartitionByRange(parts, "turns")
        .select(F.spark_partition_id().alias("part"), "turns", "conv_id", "n", F.lit(0).alias("side")),
        "sorted-conversations",
    )
    # One row per partition: its first and last string, handed to the partitions beside it.
    edges = placed.groupBy("part").agg(F.min("turns").alias("low"), F.max("turns").alias("high"))
    in_order = Window.orderBy("part")
    beside = edges.select("part", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    guests = beside.selectExpr("part", "stack(2, before, -1, after, 1) as (turns, side)").where("turns is not null")
    guests = guests.select("part", "turns", F.lit(None).cast("bigint").alias("conv_id"), F.lit(None).cast("bigint").alias("n"), "side")
    nodes = stored(placed.unionByName(guests).groupBy("part").applyInArrow(_forest, NODES), "trie-nodes")

    outer = nodes.where("name is not null").groupBy("name").agg(
        F.max("parent_name").alias("parent_name"),
        F.min("conv_id").alias("conv_id"),
        F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_at").alias("ends_at"),
    )
    outer = stored(outer, "outer-nodes")
    inner = nodes.where("name is null")
    shape = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_at"]
    parents = outer.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    merged = (
        inner.where("parent_name is null")
        .select(shape)
        .unionByName(inner.where("parent_name is not null").drop("parent_conv_id").join(parents, "parent_name").select(shape))
        .unionByName(outer.join(parents, "parent_name", "left").select(shape))
    )
    hashes = ends.select(F.col("conv_id").alias("ends_at"), "ends_sha256")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return merged.join(hashes, "ends_at", "left").select(*shape[:-1], F.coalesce("ends_sha256", nothing).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations regrown from shared openings; see both functions above."""
    return prefix_trie(branched_conversations(conversations))
