"""Scores, counts, languages, licences and benchmark overlaps on texts made up for the tests."""

import itertools
import random
import textwrap

import pytest

from ledgerwise.llm import decontamination as D
from ledgerwise.llm.languages import fit_text_model, host_of, identify_languages
from ledgerwise.llm.licences import TEMPLATES, scan_licences
from ledgerwise.llm.token_counts import WORD_END, LongestMatchCounter
from ledgerwise.llm.toxicity import fit_toxicity

WORDS = {
    "en": "the and of to that this with for house water".split(),
    "de": "der und von zu das dieser mit für Haus Wasser".split(),
    "fr": "le et de à que cette avec pour maison eau".split(),
}


def prose(rng, language, n=60):
    return " ".join(rng.choices(WORDS[language], k=n))


def test_toxic_texts_score_higher(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, "en") + (" you worthless clown" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 120], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in fit_toxicity(docs, labels).score(docs).collect()}
    held_out = [(scores[i], t) for i, _, t in rows if i >= 120]
    assert min(s for s, t in held_out if t) > 0.5 > max(s for s, t in held_out if not t)
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.score for r in fit_toxicity(docs, labels).score(docs).collect()] == [pytest.approx(0, abs=1e-9)]


def test_longest_match_counts_equal_greedy_search():
    rng = random.Random(2)
    letters = b"abc"
    for _ in range(40):
        entries = {tuple(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(8)}
        entries |= {(*e, WORD_END) for e in list(entries)[:3]}
        automaton = LongestMatchCounter.from_entries(sorted(entries))
        for _ in range(30):
            text = (*rng.choices(letters, k=rng.randint(0, 14)), WORD_END)
            at = pieces = 0
            while at < len(text) and text[at:] != (WORD_END,):
                fits = [len(e) for e in entries if text[at : at + len(e)] == e]
                at += max(fits, default=1)
                pieces += 1
            assert automaton.count(text) == pieces


def test_every_pattern_of_two_substitutions_meets_a_seed():
    for replaced in itertools.combinations(range(D.WINDOW), D.SUBSTITUTIONS):
        assert any(
            not {start + place for place in mask} & set(replaced)
            for mask in D.MASKS
            for start in range(D.WINDOW - mask[-1])
        )


def test_benchmark_passages_are_found_despite_substitutions(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    items = [rng.choices(vocabulary, k=n) for n in (12, 25, 60, 11)]
    fill = lambda n: rng.choices(vocabulary, k=n)
    changed = [w if i % 6 else "other" for i, w in enumerate(items[2])]
    docs = [
        (0, fill(50) + items[0] + fill(20)),
        (1, items[1]),
        (2, fill(5) + changed + fill(5)),
        (3, fill(300)),
        (4, fill(10) + items[1][:9] + fill(10)),
        (5, items[3]),
        (6, fill(10) + items[1] + items[2]),
    ]
    rows = [(i, " ".join(words).upper() + ".", "x") for i, words in docs] + [(7, None, "x"), (8, "", "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(words)) for i, words in enumerate(items)] + [(8, None), (9, " ".join(items[1]))],
        "item_id bigint, text string",
    )
    found = {(r.doc_id, r.item_id): r.words for r in D.benchmark_overlaps(documents, benchmark).collect()}
    assert found.keys() == {(0, 0), (1, 1), (2, 2), (5, 3), (6, 1), (6, 2)}
    assert found[1, 1] == 25
    flags = {r.doc_id: r.contaminated for r in D.contamination(documents, benchmark).collect()}
    assert flags == {i: i in (0, 1, 2, 5, 6) for i in range(9)}
    assert D.contamination(documents.limit(0), benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_as_a_whole(spark):
    items = [
        (1, "What is the capital of Peru?"),
        (2, "日本の首都はどこですか。"),
        (3, "中国最长的河流是哪一条河？它流经哪些省份？"),
        (4, "Why?"),
        (5, "?!"),
    ]
    docs = [
        (10, "Quiz: what is the capital of Peru - Lima"),
        (11, "What is the old capital of Peru?"),
        (12, "問題、日本の首都はどこですか？東京です。"),
        (13, "问：中国最长的河流是哪一条河？它流经哪些省份？答"),
        (14, "They asked.\nWhy? Nobody knew"),
        (18, "they asked why nobody knew"),
        (15, "what is the"),
        (16, "capital of Peru?"),
        (17, "中国的河流"),
    ]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.words for r in D.benchmark_overlaps(documents, benchmark).collect()}
    assert found.keys() == {(10, 1), (12, 2), (13, 3), (14, 4)}
    assert (found[10, 1], found[12, 2], found[14, 4]) == (6, 11, 1)


def test_languages_fuse_text_declaration_and_address(spark):
    rng = random.Random(4)
    labelled = [(i, prose(rng, lang), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    model = fit_text_model(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"), ("de", "en", "fr"))
    rows = [(i, prose(rng, lang), lang, f"https://a.{lang}/x") for i, lang in enumerate(["en", "de", "fr"] * 20)]
    rows += [
        (100, "Radio", "fr-CA", "http://a.fr"),  # the text tells little, so the rest decides
        (101, "Radio", "DE", "http://a.de"),
        (102, None, "en", "https://a.en/x"),
        (103, "12 34 !?", "en", None),
        (104, prose(rng, "de"), None, None),
        (105, "жизнь прекрасна и удивительна " * 20, None, None),
    ]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, declared string, address string")
    got = {r.doc_id: r.language for r in identify_languages(frame, model).collect()}
    assert [got[i] for i in range(60)] == ["en", "de", "fr"] * 20
    assert [got[i] for i in range(100, 106)] == ["fr", "de", None, None, "de", None]
    assert identify_languages(frame.limit(0), model).count() == 0


def test_hosts(spark):
    urls = ["https://me@A.example.com:80/x?y#z", "src3", None, "http://b.org"]
    rows = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in rows.select(host_of(rows.u)).collect()] == ["a.example.com", "src3", "", "b.org"]


COMMENTED = ["GPL-3.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"]


def commented(name):
    """A source file's header comment with the notice wrapped between others, as such files have it."""
    notice = TEMPLATES["BSD-2-Clause"][1] + "\n\n" + TEMPLATES[name][-1] if name.startswith("BSD") else TEMPLATES[name][-1]
    parts = ["Copyright (C) someone, who wrote the first version of it", *notice.split("\n\n"), "It comes as it is, without any promise"]
    lines = [line for part in parts for line in [*textwrap.wrap(part, 70), ""]]
    return "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in lines) + " */\nint main() {\n"


def test_licences_are_declared_or_inherited(spark):
    mit = "\n".join(TEMPLATES["MIT"][1].split(", "))
    header = "# Licensed under the Apache License, Version 2.0.\nimport os\n"
    prose_lines = "the cat sat on the mat with this and that to be\n" * 20
    files = [
        (1, "a/LICENSE", "Copyright someone\n\n" + mit),
        (2, "a/b/c/code.py", "print(1)"),
        (3, "a/b/tool.py", prose_lines + header + prose_lines),
        (4, "a/d/COPYING.txt", "Released under the MIT License."),
        (5, "a/d/LICENSE", "Licensed under CC BY-NC 4.0."),
        (6, "a/d/e/x", None),
        (7, "other/x", ""),
        (8, None, prose_lines),
        (9, "ab/x", "no licence here"),
        *[(10 + i, f"src/{i}.c", commented(name) + prose_lines) for i, name in enumerate(COMMENTED)],
    ]
    frame = spark.createDataFrame([(*f, "x") for f in files], "file_id bigint, path string, text string, licence string")
    got = {r.file_id: (r.licence, r.origin, r.from_folder) for r in scan_licences(frame).collect()}
    assert got == {
        1: ("MIT", "notice", None),
        2: ("MIT", "inherited", "a"),
        3: ("Apache-2.0", "notice", None),
        4: ("MIT", "notice", None),
        5: ("CC-BY-NC-4.0", "notice", None),
        6: ("MIT", "inherited", "a/d"),
        7: (None, "none", None),
        8: (None, "none", None),
        9: (None, "none", None),
        **{10 + i: (name, "notice", None) for i, name in enumerate(COMMENTED)},
    }
    assert scan_licences(frame.limit(0)).count() == 0
