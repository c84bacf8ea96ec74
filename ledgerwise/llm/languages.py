"""Language of texts, from the text itself and from what is known about where it came from.

Bayes' rule fuses three kinds of evidence:

- the text: a naive Bayes model over byte trigrams, trained on labelled texts;
- the language that the page's markup declares, as reliable as declarations prove to be
  over the whole input;
- the address: how often each language occurs on the same host, smoothed by its suffix
  (.fr, .com), which is smoothed by all rows. A row's own text doesn't count towards its
  host's share.

A further class without any language structure takes what fits none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerwise.llm.tables import attach_by_key, stored
from ledgerwise.llm.wordhash import string_buffers

FEATURE_BITS = 16
SAMPLE_PER_LANGUAGE = 2000
"""Labelled texts of each language used for fitting, those with the smallest id hashes."""

TEXT_WEIGHT = 0.2
"""Neighbouring trigrams overlap, so each counts for less than one independent observation."""

HOST_SMOOTHING = 20.0
"""Rows that a host must hold for its own shares to weigh as much as its suffix's."""

PIECE_BYTES = 1 << 18

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def trigram_features(raw: np.ndarray) -> Iterator[np.ndarray]:
    """Feature numbers of a text's byte trigrams that hold at least two letters, piece by piece.

    A-Z count as a-z, all other ASCII characters as spaces.
    """
    for at in range(0, max(len(raw) - 2, 0), PIECE_BYTES):
        part = _LETTERS[raw[at : at + PIECE_BYTES + 2]]
        a, b, c = part[:-2], part[1:-1], part[2:]
        kept = (b != 32) & ((a != 32) | (c != 32))
        mixed = (a[kept] << np.uint32(16)) | (b[kept] << np.uint32(8)) | c[kept]
        yield (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS)


LEAST_TEXTS = 3
"""Documents a language needs to be told apart; rarer labels count as mistakes."""


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of the trigram features, one row per language and one for none."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def likelihoods(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the column text replaced by ``fit``: log-likelihoods, null without letters."""
        weights = self.weights
        others = [c for c in rows.columns if c != "text"]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                raw, starts = string_buffers(batch.column("text"))
                fits = []
                for start, stop in zip(starts[:-1], starts[1:], strict=True):
                    total, seen = np.zeros(len(weights)), 0
                    for features in trigram_features(raw[start:stop]):
                        total += weights[:, features].sum(axis=1, dtype=np.float64)
                        seen += len(features)
                    fits.append(total if seen else None)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in others), pa.array(fits, pa.list_(pa.float64()))], [*others, "fit"]
                )

        kept = rows.select(*others, "text")
        schema = kept.drop("text").schema.add("fit", ArrayType(DoubleType()))
        return kept.mapInArrow(score, schema)


def primary_tag(tag: Column) -> Column:
    """The language of a tag such as en or fr-CA, in lower case; '' if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(tag, r"\A\s*([A-Za-z]+)", 1), F.lit("")))


def labelled_languages(documents: DataFrame) -> list[str]:
    """The languages that at least ``LEAST_TEXTS`` documents are labelled with, in order."""
    labels = documents.where("text is not null").groupBy(primary_tag(F.col("lang")).alias("tag")).count()
    return [r["tag"] for r in labels.where(f"tag <> '' and count >= {LEAST_TEXTS}").orderBy("tag").collect()]


def fit_text_model(
    documents: DataFrame, languages: Sequence[str] | None = None, per_language: int = SAMPLE_PER_LANGUAGE
) -> TextModel:
    """Fit on ``documents`` (doc_id, lang, text) labelled with one of the ``languages``.

    Without ``languages``, all that the labels name are told apart. A language without any
    labelled text gets a flat model, like the class for no language.
    """
    languages = labelled_languages(documents) if languages is None else languages
    if not languages:
        return TextModel((), np.zeros((1, 1 << FEATURE_BITS), dtype=np.float32))
    documents = documents.select("doc_id", primary_tag(F.col("lang")).alias("lang"), "text")
    order = F.xxhash64("doc_id")
    ids = documents.where("doc_id is not null and text is not null").select("doc_id", "lang")
    chosen = [ids.where(F.col("lang") == x).orderBy(order, "doc_id").limit(per_language) for x in languages]
    sample = chosen[0]
    for more in chosen[1:]:
        sample = sample.union(more)
    # At most per_language rows for each language, so the broadcast is bounded.
    texts = documents.select("doc_id", "lang", "text").join(
        F.broadcast(stored(sample.distinct(), "language-sample")), ["doc_id", "lang"]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << FEATURE_BITS), dtype=np.int64)
        for batch in batches:
            raw, starts = string_buffers(batch.column("text"))
            for lang, start, stop in zip(batch.column("lang").to_pylist(), starts[:-1], starts[1:], strict=True):
                for features in trigram_features(raw[start:stop]):
                    counts[languages.index(lang)] += np.bincount(features, minlength=1 << FEATURE_BITS)
        which, feature = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x.astype(np.int64)) for x in (which, feature, counts[which, feature])], ["which", "feature", "n"]
        )

    sums = (
        texts.select("lang", "text")
        .mapInArrow(count, "which bigint, feature bigint, n bigint")
        .groupBy("which", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    counts = np.full((len(languages) + 1, 1 << FEATURE_BITS), 0.5)
    counts[sums["which"].to_numpy(dtype=int), sums["feature"].to_numpy(dtype=int)] += sums["n"].to_numpy(dtype=float)
    weights = np.log(counts / counts.sum(axis=1, keepdims=True))
    return TextModel(tuple(languages), weights.astype(np.float32))


def host_of(address: Column) -> Column:
    """The host of a URL, or the whole of an address that is none, in lower case; '' for null."""
    host = F.regexp_extract(address, r"\A[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(F.when(host != "", host).otherwise(address), F.lit("")))


def _best(scores: Column) -> Column:
    """Place of the highest score, the first of equals."""
    return F.array_position(scores, F.array_max(scores)).cast("int") - 1


def identify_languages(rows: DataFrame, model: TextModel) -> DataFrame:
    """Per row: doc_id, language, confidence and text_language.

    ``rows`` has doc_id, text, declared (a language tag such as en or fr-CA) and address
    (a URL or the name of a source); each may be null and then is no evidence. language
    is null when a text has no letters or fits no language; confidence is the posterior
    probability of the choice, text_language what the text alone suggests. Repeated rows
    each get a result; rows with a null doc_id are left out. Other columns are not read.
    """
    names = [*model.languages, None]
    places = range(len(names))
    tag = F.lower(F.regexp_extract("declared", r"\A\s*([A-Za-z]+)", 1))
    host = host_of(F.col("address"))
    prepared = rows.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.when(tag.isin(*model.languages), tag).when(tag != "", "other").alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, r"\.([a-z]+)\z", 1).alias("suffix"),
        F.col("text").cast("string").alias("text"),
    )
    scored = stored(
        model.likelihoods(prepared).withColumn("by_text", F.when(F.col("fit").isNotNull(), _best(F.col("fit")))),
        "text-likelihoods",
    )

    tallies = [F.count_if(F.col("by_text") == n).alias(f"n{n}") for n in places]
    hosts = stored(
        scored.groupBy("host", "suffix").agg(F.count(F.lit(1)).alias("rows"), *tallies), "host-languages"
    )
    sums = [F.sum(f"n{n}").alias(f"s{n}") for n in places]
    suffixes = stored(hosts.groupBy("suffix").agg(F.count(F.lit(1)).alias("hosts"), *sums), "suffix-languages")
    overall = suffixes.agg(*[F.coalesce(F.sum(f"s{n}"), F.lit(0)) for n in places]).first()
    overall = [(n + 1) / (sum(overall) + len(names)) for n in overall]

    in_suffix = sum((F.col(f"s{n}") for n in places), F.lit(0))
    shares = [(F.col(f"s{n}") + HOST_SMOOTHING * overall[n]) / (in_suffix + HOST_SMOOTHING) for n in places]
    hosts = stored(
        attach_by_key(hosts, suffixes, "suffix", "hosts", hosts.count()).select(
            "host", "rows", *[f"n{n}" for n in places], F.array(*shares).alias("shares")
        ),
        "host-priors",
    )

    # At most (languages + 1) x (languages + 2) counts.
    agreement = scored.where("declared is not null and by_text is not null").groupBy("by_text", "declared").count()
    seen = {(r["by_text"], r["declared"]): r["count"] for r in agreement.collect()}
    tags = [*model.languages, "other"]

    def declared_given(n: int) -> Column:
        total = sum(seen.get((n, t), 0) for t in tags) + len(tags)
        chances = [F.when(F.col("declared") == t, F.lit(float(np.log((seen.get((n, t), 0) + 1) / total)))) for t in tags]
        return F.coalesce(*chances, F.lit(0.0))

    others = sum((F.col(f"n{n}") for n in places), F.lit(0)) - F.col("by_text").isNotNull().cast("int")

    def host_prior(n: int) -> Column:
        own = F.coalesce((F.col("by_text") == n).cast("int"), F.lit(0))
        share = F.col("shares")[n] * HOST_SMOOTHING
        return F.log((F.col(f"n{n}") - own + share) / (others + HOST_SMOOTHING))

    posterior = F.array(*[TEXT_WEIGHT * F.col("fit")[n] + declared_given(n) + host_prior(n) for n in places])
    language = F.array(*[F.lit(x) for x in names])
    relative = F.transform("posterior", lambda x: F.exp(x - F.array_max("posterior")))
    return (
        attach_by_key(scored, hosts, "host", "rows", scored.count())
        .withColumn("posterior", F.when(F.col("fit").isNotNull(), posterior))
        .select(
            "doc_id",
            F.get(language, _best(F.col("posterior"))).alias("language"),
            (1 / F.aggregate(relative, F.lit(0.0), lambda a, b: a + b)).alias("confidence"),
            F.get(language, F.col("by_text")).alias("text_language"),
        )
    )
