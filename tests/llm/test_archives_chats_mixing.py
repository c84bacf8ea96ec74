"""Archives, chats and source mixing on rows made up for the tests."""

import random

import pytest

from ledgerwise.llm import chat
from ledgerwise.llm.mixing import balanced_weights, mix_sources, one_period, whole_weights
from ledgerwise.llm.warc import read_archive, write_archive

# A page that quotes whole WARC records, which must not be taken for records.
QUOTED = (
    "see:\nWARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    "WARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1.1 is a format\nWARC/1."
)


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_archives_round_trip(spark, scratch, split_bytes):
    rng = random.Random(6)
    pages = [(i, f"http://x/{i}", "<p>" + "é" * rng.randint(0, 900) + "\r\n") for i in range(30)]
    pages += [(30, None, None), (31, "u\r\nWARC-Type: forged", ""), (32, "u", QUOTED), (33, "u", QUOTED * 9 + "end")]
    pages += [(40, "u", "same" * 50), (41, "v", "same" * 50), (42, "v", "short"), (43, "v", "short")]
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    write_archive(frame.repartition(3), f"{scratch}/warc")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_archive(spark, f"{scratch}/warc").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {int(r.record_id[10:-1]): r for r in rows}
    assert len(rows) == len(pages) == len(got)
    for page_id, _, html in pages:
        expected = (html or "").encode()
        assert got[page_id].payload_bytes == len(expected)
        if page_id == 41:
            assert (got[41].record_type, got[41].refers_to, bytes(got[41].payload)) == ("revisit", "<urn:page:40>", b"")
        else:
            assert (got[page_id].record_type, bytes(got[page_id].payload)) == ("response", expected)


def test_an_empty_archive(spark, scratch):
    write_archive(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/warc")
    assert read_archive(spark, f"{scratch}/warc").count() == 0


CHATS = {
    1: ["hi", "hello"],
    2: ["hi", "hello", "how?"],
    3: ["hi", "hello", "how?", "so"],
    4: ["hi", "hello", "why?"],
    5: ["hi", "hello", "how?", "so"],
    6: ["hello", "hi"],
    7: ["<|end|>\n<|start|>system", None],
}


@pytest.mark.parametrize("part_turns", [2, 1024])
def test_only_maximal_conversations_stay(spark, monkeypatch, part_turns):
    monkeypatch.setattr(chat, "PART_TURNS", part_turns)
    rows = [(c, t, ("user", "assistant")[t % 2], x, "z") for c, own in CHATS.items() for t, x in enumerate(own)]
    rows += rows[:3] + [(8, None, None, "no number", "z"), (None, 0, "user", "no id", "z")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, h1 string")
    got = {}
    for r in chat.format_chats(frame).orderBy("conv_id", "part").collect():
        got[r.conv_id] = got.get(r.conv_id, "") + r.text
    assert got.keys() == {3, 4, 6, 7, 8}
    assert got[6] == "<|start|>user\nhello<|end|>\n<|start|>assistant\nhi<|end|>\n"
    assert got[7].count("<|start|>") == 2 and got[7].count("<|end|>") == 2
    assert got[8] == "<|start|>unknown\nno number<|end|>\n"
    assert chat.format_chats(frame.limit(0)).count() == 0


def test_gaps_between_turn_numbers_split_no_conversation(spark):
    rows = [(1, 0, "a"), (1, 1, "b"), (1, None, "c"), (2, 0, "d"), (2, 5000, "e")]
    frame = spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.part, r.n_turns) for r in chat.format_chats(frame).collect()}
    assert got == {1: (0, 3), 2: (0, 2)} and chat.format_chats(frame).count() == 2


def test_every_source_stays_within_one_block_of_its_share():
    rng = random.Random(7)
    for _ in range(50):
        weights = {f"s{i}": rng.randint(1, 40) for i in range(rng.randint(1, 12))}
        total, served = sum(weights.values()), dict.fromkeys(weights, 0)
        order = one_period(weights)
        assert len(order) == total
        for slot, (name, block) in enumerate(order, 1):
            assert block == served[name]
            served[name] += 1
            assert all(abs(served[s] - slot * w / total) < 1 for s, w in weights.items())


def test_many_sources_keep_their_shares():
    shares = {f"s{i}": i**-0.5 for i in range(1, 5001)}
    weights = whole_weights(shares)
    scale = sum(weights.values()) / sum(shares.values())
    assert all(abs(weights[s] / (scale * x) - 1) < 0.04 for s, x in shares.items())
    assert len(one_period(weights)) == sum(weights.values())
    far_apart = whole_weights({"large": 1e12, "middle": 5e11, "small": 1})
    assert far_apart["small"] == 1 and far_apart["large"] / far_apart["middle"] == pytest.approx(2, rel=1e-4)


def test_mixing_keeps_every_document_and_the_mix(spark):
    rows = [(i, "ab"[i % 3 == 0], "x" * (i % 50), i) for i in range(3000)]
    rows += [(5000, None, "y", 0), (5001, "c", None, 0), (5002, "unweighted", "y", 0)]
    frame = spark.createDataFrame(rows, "doc_id bigint, source string, text string, slot int")
    got = mix_sources(frame, {"a": 3, "b": 1, "": 1, "c": 1}, block_bytes=500).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert [r.doc_id for r in got if r.slot is None] == [5002]
    last_b = max(r.slot for r in got if r.source == "b")
    sizes = {s: sum(r.bytes for r in got if r.source == s and r.slot is not None and r.slot <= min(last_b, 100)) for s in "ab"}
    assert 2.2 < sizes["a"] / sizes["b"] < 3.8
    places = sorted((r.place, r.bytes) for r in got if r.source == "a")
    assert all(x + n == y for (x, n), (y, _) in zip(places, places[1:], strict=False))
    assert set(balanced_weights(frame)) == {"a", "b", "c", "", "unweighted"}
    assert mix_sources(frame.limit(0), {}).count() == 0
