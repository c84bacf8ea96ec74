"""The prefix trie, the similarity join and the filter audit against brute force, on texts made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest

from ledgerwise.llm.filter_audit import audit_filters
from ledgerwise.llm.jaccard_join import segment_keys, similar_texts
from ledgerwise.llm.prefix_trie import conversation_trie

# Conversations ---------------------------------------------------------------------


def regrown(rows):
    """Rebuilt turn lists by conversation."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        own[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in own.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 9 for c in own}
    return {c: own.get(c - c % 5, [])[: taken[c]] + own[c][taken[c] :] for c in own}


def brute_trie(rows):
    whole = regrown(rows)
    members = defaultdict(list)
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[tuple(whole[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    found = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(whole[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        found.append(
            (convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest())
        )
    return sorted(found, key=str)


def made_up_conversations():
    rng = random.Random(3)
    rows = []
    for conv in range(160):
        for turn in range(rng.choice([1, 2, 2, 3, 7, 12, 20])):
            text = rng.choice(["hi", "Grüße", "", None, "tell me more"]) if rng.random() < 0.9 else f"{conv} {turn}"
            rows.append((conv, turn if rng.random() < 0.95 else None, rng.choice(["user", "user", None]), text))
    rows += [(500, t, "user", "the same") for t in range(40)] + [(505, t, "user", "the same") for t in range(30)]
    rows += [(600, 1, "user", "twice"), (600, 1, "user", "twice"), (-7, 0, "user", "hi"), (10**12, 3, "user", "hi")]
    return rows


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_trie_equals_brute_force(spark, parts):
    rows = made_up_conversations()
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, depth string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        got = sorted((tuple(r) for r in conversation_trie(table).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == brute_trie(rows)
    assert conversation_trie(table.limit(0)).count() == 0


# Similar texts ---------------------------------------------------------------------


def similar_pair(rng, size, differing):
    """Two hash sets whose sizes add up to ``size`` and that differ in so many elements."""
    both = (size - differing) // 2
    pool = np.unique(rng.integers(0, 2**63, both + differing, dtype=np.uint64))
    rng.shuffle(pool)
    more = rng.integers(0, differing + 1) if differing else 0
    return np.sort(np.concatenate([pool[:both], pool[both : both + more]])), np.sort(
        np.concatenate([pool[:both], pool[both + more :]])
    )


def test_every_similar_pair_shares_a_segment():
    rng = np.random.default_rng(4)
    for size in [2, 4, 9, 12, 18, 27, 36, 45, 60, 99, 180, 400, 1500, 9000]:
        for _ in range(40):
            a, b = similar_pair(rng, size, size * 20 // 180)
            both = len(np.intersect1d(a, b))
            if 100 * both >= 80 * (len(a) + len(b) - both):
                assert len(np.intersect1d(segment_keys(a, 80), segment_keys(b, 80))), (len(a), len(b))


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows, percent):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("percent", [80, 60])
def test_similar_texts_equal_brute_force(spark, percent):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one TWO"), (5, "a b c d e"), (6, "a b c d e f")]
    for family in range(25):
        base = rng.choices(words, k=rng.choice([6, 9, 14, 30, 120, 900]))
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 3, len(base) // 40])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy) + (" " + passage if family % 3 == 0 else "")))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, bucket string")
    got = similar_texts(table, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_groups(rows, percent)
    if percent == 80:
        assert similar_texts(table.limit(0)).count() == 0
        twice = similar_texts(table.union(table)).collect()
        assert sorted(map(tuple, twice)) == sorted(map(tuple, got + got))


# Filters ---------------------------------------------------------------------------


def brute_audit(docs, labels):
    fails, parts = {}, defaultdict(list)
    for i, (doc, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": any(d < doc and (t or "") == text for d, t, _ in docs),
        }
        parts[source or ""].append(i)
    good, toxic = ({d for d, *marks in labels if marks[k] == 1} for k in (0, 1))
    found, fair = {}, defaultdict(int)
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            rest = list(members)
            for step, name in enumerate(order, 1):
                out = [i for i in rest if fails[i][name]]
                rest = [i for i in rest if not fails[i][name]]
                failing = [i for i in members if fails[i][name]]
                only = [i for i in failing if sum(fails[i].values()) == 1]
                ids = [docs[i][0] for i in out]
                found[part, order, step] = (
                    len(rest), len(out), len(failing) - len(out), len(only), sum(d in good for d in ids), sum(d in toxic for d in ids)
                )
                fair[part, name] += len(out)
    return {k: (*v, fair[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(7)
    docs = [(0, None, None), (1, "", "web"), (2, "", ""), (3, "\x0b\x1c x", "web")]
    for i in range(4, 150):
        words = [rng.choice(["the", "of", f"w{rng.randrange(400)}", "Über"]) for _ in range(rng.choice([10, 49, 50, 51, 80]))]
        text = " ".join(words) + rng.choice(["", "", " 100%", " ABCDEFGHIJKLMNOPQRSTUVWXYZ"])
        docs.append((i, rng.choice([text, text, docs[-1][1]]), rng.choice(["web", "books", None])))
    docs.append(docs[60])
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (999, 1, 1)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, source string, part string")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    got = audit_filters(table, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_audit(docs, labels)
    assert len(got) == 3 * 600
    assert audit_filters(table.limit(0), marks).count() == 0
