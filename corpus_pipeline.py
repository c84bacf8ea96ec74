"""From raw documents to a training order, in five stages.

Each stage takes (spark, docs, data folder) and returns the documents that go on, with
the columns of ``documents``; the last returns the training order. ``run`` writes every
stage as Parquet to the session's shared folder and reads it back for the next, so a
failure costs one stage and nothing is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.decontamination import benchmark_overlaps
from ledgerwise.llm.exact_duplicates import DigestIndex
from ledgerwise.llm.languages import fit_text_model, identify_languages
from ledgerwise.llm.mixing import balanced_weights, mix_sources
from ledgerwise.llm.near_duplicates import near_duplicate_groups
from ledgerwise.llm.tables import new_folder, stored


def _without(docs: DataFrame, rejected: DataFrame, kind: str) -> DataFrame:
    """Documents whose id isn't among the rejected ones. Rows without an id can't be judged and go."""
    gone = stored(rejected.select("doc_id").distinct(), kind)
    return docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters or of no language go."""
    rows = docs.withColumns({"declared": F.col("lang"), "address": F.col("source")})
    found = identify_languages(rows, fit_text_model(docs))
    return _without(docs, found.where("language is null"), "no-language")


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the largest id. Of repeated rows with one id one stays."""
    found = DigestIndex(spark, new_folder(spark, "digest-index")).add(docs)
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-rows")
    single = docs.join(repeated, "doc_id", "left_anti")
    reduced = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return _without(single.unionByName(reduced), found.where("not kept"), "exact-copies")


def distinct_content(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return _without(docs, near_duplicate_groups(docs).where("not kept"), "near-copies")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _without(docs, benchmark_overlaps(docs, benchmark), "contaminated")


def training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All remaining documents in slots that keep the sources' target mix; see ``mix_sources``."""
    return mix_sources(docs, balanced_weights(docs))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_content),
    ("decontamination", without_benchmark),
    ("mixing", training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
