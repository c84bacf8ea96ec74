"""From candidate buckets to groups of texts with similar shingle sets.

Operators that search for similar texts differ in how they put likely partners into common
buckets. What follows is the same for all, and lives here:

1. Texts with equal shingle sets are one class, named by its smallest document id.
2. Short parity marks give a lower bound of how much two sets differ, which rules out most
   chance partners without their full sets.
3. Each bucket has a leader, its smallest class. Every class is first compared with a few
   leaders that its mark leaves possible: those it shares most buckets with. That is a fixed
   number of comparisons per class, however large a group is, and joins up most of each group.
4. Buckets whose members are not all joined by then are compared in blocks of bounded size.
   Full sets are fetched only for classes with a possible partner outside their component, and
   only links that join something new are reported.
5. Links connect classes; every document takes its class's component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.components import connected_components
from ledgerwise.llm.tables import attach_by_key, stored
from ledgerwise.llm.wordhash import hash_words, mix64, shingles, small_batches

SHINGLE_WORDS = 5
BLOCK = 1000
"""Classes of one bucket compared at a time: bounds a task's memory to two blocks of sets."""

LEADERS = 4
"""Leaders a class is compared with before whole buckets are."""

ID_BITS = 25
PARITY_BITS = 2048
SHORT_BYTES = 64
"""How much of a mark is sent for every class and leader that share a bucket."""

WIDE_BITS = 1 << 14
"""Bits of a second mark, which tells long sets apart better; only what the first mark leaves is sent with it."""


def text_rows(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id and text of the documents that have an id."""
    return documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text")
    )


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    found, bounds = shingles(*hash_words(texts), SHINGLE_WORDS)
    for at, end in zip(bounds[:-1], bounds[1:], strict=True):
        yield np.unique(found[at:end])


def _set_name(own: np.ndarray) -> bytes:
    return np.array([own.sum(), mix64(own).sum()], dtype=np.uint64).tobytes()


def describe_sets(rows: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Per document: set size, a 128-bit name of the set and, if asked for, the buckets ``keys_of`` puts it in."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, names, keys = [], [], []
            for own in text_sets(batch.column("text")):
                sizes.append(len(own))
                names.append(_set_name(own))
                keys.append(keys_of(own).view(np.int64) if keys_of and len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(names, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "name", "keys"],
            )

    columns = "doc_id bigint, n_shingles bigint, name binary, keys array<bigint>"
    return rows.mapInArrow(describe, columns)


def set_classes(described: DataFrame) -> DataFrame:
    """One row per distinct shingle set: name, class_id and how many documents have it."""
    shingled = described.where("n_shingles > 0")
    return stored(
        shingled.groupBy("name").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "set-classes"
    )


def class_buckets(described: DataFrame, classes: DataFrame) -> DataFrame:
    """Every class with each of its buckets, once however often its document is repeated."""
    own = classes.select(F.col("class_id").alias("doc_id"), "name")
    keys = described.select("doc_id", "name", "keys").join(own, ["doc_id", "name"]).groupBy("doc_id", "name")
    return keys.agg(F.first("keys").alias("keys")).select(F.col("doc_id").alias("class_id"), F.explode("keys").alias("bucket"))


def _place(class_id: str = "class_id") -> Column:
    return F.shiftrightunsigned(F.xxhash64(class_id), 64 - ID_BITS)


def _chosen_texts(rows: DataFrame, wanted: DataFrame) -> tuple[DataFrame, Callable]:
    """``rows`` with the place of their id, and a function that keeps the wanted rows of a batch.

    ``wanted`` has the places of all wanted ids. They are broadcast as a bitmap of fixed size, so
    no text is shuffled. Ids that share a place with a wanted one are kept too.
    """
    words = (
        wanted.selectExpr("place div 32 as word", "shiftleft(1L, int(place % 32)) as bit")
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(1 << (ID_BITS - 5), dtype=np.uint32)
    bitmap[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64).astype(np.uint32)
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.column("place").to_numpy()
        return batch.filter(pa.array((shared.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1))

    ids = rows.select(F.col("doc_id").alias("class_id"), "text")
    return ids.select("class_id", _place().alias("place"), "text"), choose


def recomputed_buckets(
    rows: DataFrame, described: DataFrame, classes: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Every class with each of its buckets, computed from its text again, and a few documents that are no class.

    Where a set has very many keys, reading the texts twice is cheaper than to store the keys of
    all documents and to shuffle them. Ids that several rows share need the name of the set
    to tell which of their texts is the class; only their keys are shuffled by document.
    """

    def keyed(wanted: DataFrame) -> DataFrame:
        texts, choose = _chosen_texts(rows, wanted)

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                chosen = choose(batch)
                own = list(text_sets(chosen.column("text")))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": chosen.column("class_id"),
                        "name": pa.array([_set_name(x) for x in own], pa.binary()),
                        "keys": pa.array([keys_of(x).view(np.int64) if len(x) else None for x in own], pa.list_(pa.int64())),
                    }
                )

        return texts.mapInArrow(build, "doc_id bigint, name binary, keys array<bigint>")

    places = classes.select(_place().alias("place"))
    repeated = described.groupBy("doc_id").count().where("count > 1").select(_place("doc_id").alias("place"))
    repeated = stored(repeated.distinct(), "repeated-places")
    single = keyed(places.join(repeated, "place", "left_anti"))
    buckets = single.select(F.col("doc_id").alias("class_id"), F.explode("keys").alias("bucket"))
    if repeated.isEmpty():
        return buckets
    several = classes.withColumn("place", _place()).join(repeated, "place", "left_semi").select("class_id", "name")
    return buckets.unionByName(class_buckets(keyed(repeated), several))


def _from_sets(rows: DataFrame, wanted: DataFrame, describe: Callable[[list[np.ndarray]], dict[str, pa.Array]], columns: str) -> DataFrame:
    """What ``describe`` makes of the shingle sets of the ``wanted`` classes (class_id), and of few others."""
    texts, choose = _chosen_texts(rows, wanted.select(_place().alias("place")))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            chosen = choose(batch)
            own = list(text_sets(chosen.column("text")))
            yield pa.RecordBatch.from_pydict({"class_id": chosen.column("class_id"), **describe(own)})

    return texts.mapInArrow(build, f"class_id bigint, {columns}")


def _set_marks(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Sizes and parity marks of the wanted classes' sets."""

    def describe(own: list[np.ndarray]) -> dict[str, pa.Array]:
        return {
            "size": pa.array([len(x) for x in own], pa.int64()),
            "mark": pa.array([parity(x).tobytes() for x in own], pa.binary()),
            "wide": pa.array([parity(x, WIDE_BITS).tobytes() for x in own], pa.binary()),
        }

    return _from_sets(rows, wanted, describe, "size bigint, mark binary, wide binary")


def _full_sets(rows: DataFrame, wanted: DataFrame, repeated: DataFrame) -> DataFrame:
    """The shingle sets of the wanted classes.

    They take more room than the texts, so they are built again for the few classes that are
    compared, instead of being stored for all that share a bucket.
    """

    def describe(own: list[np.ndarray]) -> dict[str, pa.Array]:
        return {"shingles": pa.array([x.tobytes() for x in own], pa.binary())}

    return _without_repeats(_from_sets(rows, wanted, describe, "shingles binary"), repeated)


def _without_repeats(sets: DataFrame, repeated: DataFrame) -> DataFrame:
    """Each row of an id once. Only the rows of ``repeated`` ids are compared for that."""
    if repeated.isEmpty():
        return sets
    several = sets.join(repeated, "class_id", "left_semi").dropDuplicates()
    return sets.join(repeated, "class_id", "left_anti").unionByName(several)


def jaccard_at_least(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 x intersection >= percent x union, for sorted distinct arrays."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    if len(a) > len(b):
        a, b = b, a
    place = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = int((b[place] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def parity(own: np.ndarray, bits: int = PARITY_BITS) -> np.ndarray:
    """A bit per residue of the hashes, set where an odd number of them falls.

    Two sets differ in at least as many elements as their parities differ in bits.
    """
    odd = np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _as_sets(table: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles").combine_chunks()]


def _link_table(found: list[tuple[int, int]]) -> pa.Table:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _leader_links(percent: int):
    def compare(key, table):
        """Links of a leader to those of its followers that are similar enough."""
        leader = key[0].as_py()
        ids, sets = table.column("class_id").to_pylist(), _as_sets(table)
        own = [x for i, x in zip(ids, sets, strict=True) if i == leader]
        return _link_table(
            [
                (leader, i)
                for i, other in zip(ids, sets, strict=True)
                if i != leader and any(jaccard_at_least(x, other, percent) for x in own)
            ]
        )

    return compare


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end where a group of the sorted ``keys`` ends, and the bounds of their groups."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        whole = pa.concat_batches([*rest, batch])
        change = np.zeros(max(whole.num_rows - 1, 0), dtype=bool)
        for key in keys:
            column = whole.column(key).to_numpy(zero_copy_only=False)
            change |= column[1:] != column[:-1]
        starts = np.flatnonzero(change) + 1
        if len(starts):
            yield whole.slice(0, int(starts[-1])), np.concatenate([[0], starts])
        rest = [whole.slice(int(starts[-1]) if len(starts) else 0)]
    if rest and rest[0].num_rows:
        yield rest[0], np.array([0, rest[0].num_rows])


def _by_group(rows: DataFrame, keys: list[str], judge: Callable, columns: str) -> DataFrame:
    """``rows`` that ``judge`` keeps, given the numpy columns of one group of ``keys`` at a time.

    Cheaper than ``applyInArrow`` where there are very many small groups.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in _runs(batches, keys):
            numbers = {c: batch.column(c).to_numpy() for c in batch.schema.names if c != "mark"}
            marks = np.frombuffer(b"".join(batch.column("mark").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            wanted = np.zeros(batch.num_rows, dtype=bool)
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                wanted[at:end] = judge({c: v[at:end] for c, v in numbers.items()}, marks[at:end])
            yield batch.filter(pa.array(wanted)).select([c.split()[0] for c in columns.split(", ")])

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(select, columns)


def _possible(marks: np.ndarray, sizes: np.ndarray, i: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` may be similar enough to row i."""
    differing = np.bitwise_count(marks[others] ^ marks[i]).sum(axis=1, dtype=np.int64)
    return others[differing * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]


def _possible_followers(percent: int):
    def judge(rows: dict[str, np.ndarray], marks: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(marks), dtype=bool)
        is_leader = rows["class_id"] == rows["leader"]
        for i in np.flatnonzero(is_leader):
            wanted[_possible(marks, rows["size"], i, np.flatnonzero(~is_leader), percent)] = True
        return wanted

    return judge


def _partners(rows: dict[str, np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each class of a block's left part: the classes to compare it with and the components.

    The caller may join components in the array it gets.
    """
    part, left, right = rows["part"], rows["left"][0], rows["right"][0]
    root = rows["component"].copy()
    for i in np.flatnonzero(part == left):
        open_ = root != root[i]
        if left == right:
            open_[: i + 1] = False
        else:
            open_ &= part != left
        yield i, np.flatnonzero(open_), root


def _possible_partners(percent: int):
    def judge(rows: dict[str, np.ndarray], marks: np.ndarray) -> np.ndarray:
        wanted = np.zeros(len(marks), dtype=bool)
        for i, others, _ in _partners(rows):
            likely = _possible(marks, rows["size"], i, others, percent)
            wanted[likely] = True
            wanted[i] |= len(likely) > 0
        return wanted

    return judge


def _block_links(percent: int):
    def compare(key, table):
        """Links between components that this block is the first to join."""
        component = table.column("component").to_numpy()
        sets = _as_sets(table)
        found: list[tuple[int, int]] = []
        for i, others, root in _partners({c: table.column(c).to_numpy() for c in ("part", "left", "right", "component")}):
            for j in others:
                if root[i] != root[j] and jaccard_at_least(sets[i], sets[j], percent):
                    found.append((component[i], component[j]))
                    root[root == root[j]] = root[i]
        return _link_table(found)

    return compare


def _beside_leaders(followers: DataFrame) -> DataFrame:
    """leader, part and class_id of followers and of the leaders themselves.

    A leader with many followers is sent to several tasks; its followers go to one each.
    """
    leaders = followers.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    return (
        followers.withColumn("salt", F.pmod(F.xxhash64("class_id"), F.lit(1 << 20)))
        .join(leaders, "leader")
        .select("leader", F.pmod("salt", "parts").cast("int").alias("part"), "class_id")
        .union(
            leaders.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("leader").alias("class_id"))
        )
    )


def _first_links(placed: DataFrame, marks: DataFrame, full_sets: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links of every class to the few leaders that it is most likely similar to, where they hold."""
    shared = placed.where("class_id <> leader").groupBy("class_id", "leader").agg(F.sum("buckets").alias("buckets"))
    shared = stored(shared, "shared-leaders")
    # Part of the mark rules out most chance partners, so that few whole marks are sent.
    possible = shared
    for mark in (F.substring("mark", 1, SHORT_BYTES).alias("mark"), F.col("mark")):
        marked = _beside_leaders(possible).join(marks.select("class_id", "size", mark), "class_id")
        possible = _by_group(marked, ["leader", "part"], _possible_followers(percent), "class_id bigint, leader bigint")
        possible = stored(possible.distinct(), "possible-leaders")
    closest = Window.partitionBy("class_id").orderBy(F.col("buckets").desc(), "leader")
    ranked = possible.join(shared, ["class_id", "leader"]).withColumn("place", F.row_number().over(closest))
    followers = ranked.where(F.col("place") <= LEADERS).select("class_id", "leader")
    compared = stored(_beside_leaders(stored(followers, "followers")), "compared")
    rows = compared.join(full_sets(compared), "class_id")
    return rows.groupBy("leader", "part").applyInArrow(_leader_links(percent), "a bigint, b bigint")


def _further_links(
    placed: DataFrame, marks: DataFrame, full_sets: Callable[[DataFrame], DataFrame], joined: DataFrame, percent: int
) -> DataFrame:
    """Links between components of ``joined`` (node, component) that share a bucket."""
    members = placed.join(joined.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "bucket", "class_id", "leader", F.coalesce("component", "class_id").alias("component")
    )
    members = stored(members, "bucket-components")
    of_leader = F.min(F.when(F.col("class_id") == F.col("leader"), F.col("component")))
    buckets = (
        members.groupBy("bucket")
        .agg(
            of_leader.alias("main"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.count(F.lit(1)).alias("size"),
        )
        .where("low < high")
        .select("bucket", "main", "size")
    )
    open_ = attach_by_key(members, stored(buckets, "open-buckets"), "bucket", "size", members.count())
    open_ = stored(open_.withColumn("rest", F.col("component") != F.col("main")), "open-members")
    parts = open_.groupBy("bucket").agg(
        F.ceil(F.count_if("rest") / BLOCK).cast("int").alias("rest_parts"),
        F.ceil(F.count_if(~F.col("rest")) / BLOCK).cast("int").alias("main_parts"),
        F.count(F.lit(1)).alias("members"),
    )
    # Parts 0 to r - 1 hold the rest, the following ones the leader's group. The rest meets
    # every part, the leader's group only the rest.
    number = F.xxhash64("class_id")
    own = F.when(F.col("rest"), F.pmod(number, F.col("rest_parts"))).otherwise(
        F.col("rest_parts") + F.pmod(number, F.col("main_parts"))
    )
    met = F.when(F.col("rest"), F.col("rest_parts") + F.col("main_parts")).otherwise(F.col("rest_parts"))
    blocks = (
        attach_by_key(open_, stored(parts, "bucket-blocks"), "bucket", "members", open_.count())
        .withColumn("part", own.cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
        .select(
            "class_id", "component", "bucket", "part",
            F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"),
        )
    )
    marked = blocks.join(marks.select("class_id", "size", "mark"), "class_id")
    columns = "class_id bigint, component bigint, bucket bigint, part int, left int, right int"
    possible = _by_group(marked, ["bucket", "left", "right"], _possible_partners(percent), columns)
    possible = stored(possible.distinct(), "possible-partners")
    # Members of one group share many buckets. Those with the same classes left need one comparison.
    block = ["bucket", "left", "right"]
    who = [F.bit_xor(F.xxhash64("class_id", "part")).alias("who"), F.sum(F.hash("class_id", "part").cast("bigint")).alias("total")]
    same = possible.groupBy(*block).agg(F.count(F.lit(1)).alias("size"), *who)
    once = same.groupBy("left", "right", "size", "who", "total").agg(F.min("bucket").alias("bucket")).select(*block)
    marked = possible.join(once, block).join(marks.select("class_id", "size", F.col("wide").alias("mark")), "class_id")
    likely = stored(_by_group(marked, block, _possible_partners(percent), columns).distinct(), "likely-partners")
    whole = likely.join(full_sets(likely), "class_id").groupBy(*block)
    return whole.applyInArrow(_block_links(percent), "a bigint, b bigint")


def linked_groups(rows: DataFrame, described: DataFrame, classes: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    ``members`` says which classes (class_id) are in which bucket (bucket); only classes that
    share one are compared. A document without words is its own group. Repeated rows with
    one id are one document of the first such text's group.
    """
    buckets = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.min("class_id").alias("leader"),
            F.bit_xor(F.xxhash64("class_id")).alias("who"),
            F.sum(F.hash("class_id").cast("bigint")).alias("total"),
        )
        .where("size > 1")
    )
    # Buckets of equal membership need one comparison. Where two texts share an id, it cancels
    # out in ``who`` but not in ``total``.
    once = buckets.groupBy("who", "total", "size", "leader").agg(
        F.min("bucket").alias("bucket"), F.count(F.lit(1)).alias("buckets")
    )
    once = stored(once.select("bucket", "leader", "size", "buckets"), "distinct-buckets")
    placed = attach_by_key(members, once, "bucket", "size", members.count())
    placed = stored(placed.select("bucket", "class_id", "leader", "buckets"), "placements")
    repeated = described.groupBy(F.col("doc_id").alias("class_id")).count().where("count > 1").select("class_id")
    repeated = stored(repeated, "repeated-rows")
    marks = _without_repeats(stored(_set_marks(rows, placed), "set-marks"), repeated)

    def full_sets(wanted: DataFrame) -> DataFrame:
        return _full_sets(rows, wanted, repeated)

    near = connected_components(stored(_first_links(placed, marks, full_sets, percent), "leader-links"))
    far = connected_components(stored(_further_links(placed, marks, full_sets, near, percent), "further-links"))
    merged = far.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    alone = merged.select(F.col("component").alias("node"), "merged")
    found = (
        near.join(merged, "component", "left").select("node", F.coalesce("merged", "component").alias("component"))
        .unionByName(alone.join(near, "node", "left_anti").select("node", F.col("merged").alias("component")))
    )
    groups = classes.join(found, F.col("class_id") == F.col("node"), "left").select(
        "name", "copies", F.coalesce("component", "class_id").alias("component_id")
    )
    shingled = described.where("n_shingles > 0").select("doc_id", "n_shingles", "name")
    grouped = attach_by_key(shingled, groups, "name", "copies", described.count())
    bare = described.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").unionByName(bare)
