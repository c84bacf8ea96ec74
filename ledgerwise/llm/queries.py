"""Runnable text jobs: each takes a session and the folder holding the input tables.

The folder holds ``documents.parquet`` and, where a job needs them, ``labels.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``conversations.parquet``. Every job reads
its whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.chat import format_chats
from ledgerwise.llm.decontamination import contamination
from ledgerwise.llm.exact_duplicates import DigestIndex
from ledgerwise.llm.filter_audit import audit_filters
from ledgerwise.llm.jaccard_join import similar_texts
from ledgerwise.llm.languages import fit_text_model, identify_languages
from ledgerwise.llm.mixing import balanced_weights, mix_sources
from ledgerwise.llm.near_duplicates import near_duplicate_groups
from ledgerwise.llm.prefix_trie import conversation_trie
from ledgerwise.llm.tables import new_folder
from ledgerwise.llm.token_counts import count_tokens, read_vocabulary
from ledgerwise.llm.toxicity import fit_toxicity
from ledgerwise.llm.warc import read_archive, write_archive

TOXIC_FROM = 0.7
"""Score from which a text counts as toxic."""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a third of the ids (by hash) is held out from training."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = fit_toxicity(documents, _table(spark, data_dir, "labels").where(~held_out))
    return model.score(documents).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, by the vocabulary file given.

    Without one, the file ``word_bpe_49k.json`` in the folder that the environment
    variable TOKENIZER_DIR names is used.
    """
    folder = os.environ.get("TOKENIZER_DIR")
    if not (vocabulary or folder):
        raise ValueError("pass a vocabulary file, or set TOKENIZER_DIR to the folder that holds word_bpe_49k.json")
    path = vocabulary or os.path.join(folder, "word_bpe_49k.json")
    return count_tokens(_table(spark, data_dir, "documents"), read_vocabulary(path))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a fresh digest index makes of all documents."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return index.add(_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back and describe each payload."""
    folder = new_folder(spark, "archive")
    write_archive(_table(spark, data_dir, "pages"), folder)
    page = r"<urn:page:(-?\d+)>"
    is_revisit = F.col("record_type") == "revisit"
    return read_archive(spark, folder).select(
        F.regexp_extract("record_id", page, 1).cast("bigint").alias("page_id"),
        "payload_bytes",
        F.when(is_revisit, F.substring_index("payload_digest", ":", -1))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.regexp_extract("refers_to", page, 1).cast("bigint")).alias("refers_to"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    return contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal conversation rendered as training text."""
    return format_chats(_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; its source stands for the address it came from."""
    documents = _table(spark, data_dir, "documents")
    rows = documents.withColumns({"declared": F.col("lang"), "address": F.col("source")})
    return identify_languages(rows, fit_text_model(documents))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its visible text, its lang attribute and its URL."""
    unseen = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    pages = _table(spark, data_dir, "pages").select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace("html", unseen, " ").alias("text"),
        F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.col("url").alias("address"),
    )
    found = identify_languages(pages, fit_text_model(_table(spark, data_dir, "documents")))
    return found.withColumnRenamed("doc_id", "page_id")


def mixed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order of all documents in which large sources are damped."""
    documents = _table(spark, data_dir, "documents")
    return mix_sources(documents, balanced_weights(documents))


def shared_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What regrown conversations have in common, as a prefix trie."""
    return conversation_trie(_table(spark, data_dir, "conversations"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document over links of at least 80 percent similarity; none is missed."""
    return similar_texts(_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
