"""The whole corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline

LANGUAGES = {"de": "aeiuschtenrg", "en": "thaeondwis", "es": "aoslrdmuc", "fr": "eéaioupqtl", "nl": "ijkoedvzgb"}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_corpus():
    """Invented words in five languages, with copies, near copies, a benchmark passage and odd rows."""
    rng = random.Random(9)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(300)] for lang, letters in LANGUAGES.items()}
    rows = [(i, " ".join([*rng.choices(words[lang], k=80), "The"]), lang, f"s{i % 3}") for i, lang in enumerate([*LANGUAGES] * 12)]
    item = " ".join(rng.choices(words["en"], k=20))
    near = rows[5][1].split()
    near[40] = "changed"
    rows += [
        (100, rows[0][1].upper(), "de", "s0"),
        (101, " ".join(near), "de", "s1"),
        (102, rows[6][1] + " " + item, "en", "s1"),
        (103, None, "en", None),
        (104, "12 34 !?", "en", "s2"),
    ]
    rows.append(rows[7])
    return [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows], item


def test_pipeline_keeps_clean_texts_of_every_language(spark, scratch):
    rows, item = made_up_corpus()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "The")], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = [r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()]
    # 0 is a copy of 100, 101 nearly one of 5, 102 nearly one of 6; 103 and 104 have no letters.
    assert sorted(got) == sorted({*range(60), 100} - {0})


def test_pipeline_of_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
