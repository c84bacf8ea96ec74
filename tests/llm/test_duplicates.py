"""Exact and near duplicates against brute force, on small texts made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from ledgerwise.llm import near_duplicates as N
from ledgerwise.llm import similar_sets, tables
from ledgerwise.llm.exact_duplicates import DigestIndex
from ledgerwise.llm.tables import attach_by_key
from ledgerwise.llm.wordhash import hash_words

SCHEMA = "doc_id bigint, text string, digest string, component string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def near_groups(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def with_clashing_columns(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def odd_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "É x"), (6, "é x"), (7, "a b c")]
    for family in range(12):
        base = rng.choices(words, k=rng.choice([5, 30, 120, 900]))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    return rows


def test_near_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK", 3)
    rows = odd_texts()
    got = N.near_duplicate_groups(with_clashing_columns(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_groups(rows)


def test_repeated_rows_leave_the_groups_as_they_are(spark):
    rng = random.Random(8)
    rows = []
    for family in range(20):
        base = [f"f{family}w{i}" for i in range(100)]
        rows.append((len(rows), " ".join(base)))
        for _ in range(4):
            copy = list(base)
            for _ in range(2):
                copy[rng.randrange(len(copy))] = "other"
            rows.append((len(rows), " ".join(copy)))
    once = with_clashing_columns(spark, rows)
    got = N.near_duplicate_groups(once.union(once)).collect()
    assert len(got) == 2 * len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_groups(rows)


def test_full_sets_are_built_only_for_texts_that_are_compared(spark, monkeypatch):
    """They are larger than the texts, so none are stored for all that share a bucket."""
    kinds = {}

    def stored(rows, kind):
        kinds[kind] = rows.columns
        return tables.stored(rows, kind)

    monkeypatch.setattr(similar_sets, "stored", stored)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*words[:i], "other", *words[i + 1 :]])) for i in range(0, 100, 20)]
    got = N.near_duplicate_groups(with_clashing_columns(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_groups(rows)
    assert "leader-links" in kinds and not [kind for kind, columns in kinds.items() if "shingles" in columns]


def test_chained_copies_are_one_group(spark):
    words = [f"t{i}" for i in range(200)]
    chain = [" ".join(words[i * 8 : i * 8 + 100]) for i in range(12)]
    rows = list(enumerate(chain, 10))
    got = {r.doc_id: r.component_id for r in N.near_duplicate_groups(with_clashing_columns(spark, rows)).collect()}
    assert got == {i: g[1] for i, g in near_groups(rows).items()}
    assert set(got.values()) == {10}


def test_near_groups_of_an_empty_table(spark):
    assert N.near_duplicate_groups(with_clashing_columns(spark, [(1, "a")]).limit(0)).count() == 0


def test_word_hashes_see_words_only():
    texts = pa.array(["The  cat", "\tthe\ncat ", None, "thecat", "the cät"])
    words, bounds = hash_words(texts)
    own = [words[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert own[0] == own[1] and own[2] == [] and len(own[3]) == 1 and own[4][0] == own[0][0]
    assert len({*own[0], *own[3], *own[4]}) == 4
    long = "x" * 200_000 + " y"
    assert len(hash_words(pa.array([long]))[0]) == 2 and np.all(hash_words(pa.array([long]))[0][1] == hash_words(pa.array(["Y"]))[0])


def exact(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(lowered(t), []).append(i)
    return {
        i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    }


def test_indexes_in_folders_of_one_name_are_apart(spark, scratch):
    rows = with_clashing_columns(spark, [(1, "a text"), (1, "a text"), (2, "another")])
    for place in ("one", "two"):
        got = DigestIndex(spark, f"{scratch}/{place}/index", buckets=2).add(rows).collect()
        assert sorted((r.doc_id, r.group_size, r.kept) for r in got) == [(1, 2, True), (1, 2, True), (2, 1, True)]


def test_exact_groups_and_later_loads(spark, scratch):
    rows = odd_texts() + [(500, "same"), (501, "SAME"), (502, "same")]
    index = DigestIndex(spark, f"{scratch}/index-a", buckets=3)
    got = index.add(with_clashing_columns(spark, rows)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == exact(rows)

    later = {r.doc_id: r for r in index.add(with_clashing_columns(spark, [(900, "Same"), (901, "new")])).collect()}
    assert (later[900].keep_id, later[900].kept) == (502, False)
    assert later[901].kept
    again = {r.doc_id: r.kept for r in index.add(with_clashing_columns(spark, [(901, "new")])).collect()}
    assert again == {901: True}
    assert index.add(with_clashing_columns(spark, rows).limit(0)).count() == 0


def test_buckets_of_classes_can_be_computed_again(spark):
    """Also where rows share an id, with the same text or another one."""
    texts = ["a b c d e f", "a b c d e f", "g h i j k l m", "a b c d e f", "n o", "n o", None]
    ids = [3, 1, 1, 4, 5, 5, 6]
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string")
    for some, count in ((rows, 6), (rows.where("doc_id in (3, 4, 6)"), 2)):
        keyed = similar_sets.describe_sets(some, lambda own: own)
        classes = similar_sets.set_classes(keyed)
        expected = similar_sets.class_buckets(keyed, classes).collect()
        got = similar_sets.recomputed_buckets(some, keyed, classes, lambda own: own).collect()
        assert sorted(got) == sorted(expected) and len(got) == count


def test_hot_keys_are_looked_up_without_a_join_that_repeats_all_rows(spark):
    for key in (lambda i: i, lambda i: bytes([i % 256, i // 256]), str):
        kind = {int: "bigint", bytes: "binary", str: "string"}[type(key(1))]
        held = [(key(1),)] * 900 + [(key(i),) for i in range(2, 1200)] + [(None,)] * 40
        rows = spark.createDataFrame(held, f"k {kind}")
        groups = rows.groupBy("k").count()
        found = attach_by_key(rows, groups, "k", "count", 2138)
        assert sorted(r["count"] for r in found.collect()) == [1] * 1198 + [900] * 900
        assert "LeftAnti" not in found._jdf.queryExecution().optimizedPlan().toString()
