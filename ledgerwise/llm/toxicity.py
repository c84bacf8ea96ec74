"""Toxicity scores: a linear classifier over character n-grams with naive Bayes scaling.

Each character 3- to 5-gram of a text, hashed to one of ``BUCKETS`` features, is either
present or not. On labelled texts every feature gets a log-count ratio: the log of how
much more often toxic texts hold it than other texts. The ratio scales the feature, and
a logistic regression on the scaled features gives the final weights. Only the
``FEATURES`` features that tell the classes apart best enter the regression.

Counting, fitting and scoring run in Spark. The driver sees the chosen features and
their weights, whose number is fixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.tables import stored
from ledgerwise.llm.wordhash import string_buffers

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 20
FEATURES = 1 << 14
SAMPLE_PER_CLASS = 4000
"""Labelled texts of each class used for fitting, those with the smallest id hashes."""

PIECE_CHARS = 1 << 16
_MAX_SIZE = max(GRAM_SIZES)


def gram_features(codes: np.ndarray, size: int) -> np.ndarray:
    """Feature number of every ``size``-gram of a text given as folded code points."""
    reach = len(codes) - size + 1
    if reach <= 0:
        return np.zeros(0, dtype=np.int64)
    mixed = np.full(reach, size, dtype=np.uint32)
    for step in range(size):
        mixed *= np.uint32(0x01000193)
        mixed ^= codes[step : step + reach]
        mixed *= np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    return (mixed >> np.uint32(12)).astype(np.int64)


def _texts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Code points of every text, A-Z lower-cased and one space on either side."""
    raw, starts = string_buffers(texts)
    for at, end in zip(starts[:-1], starts[1:], strict=True):
        own = raw[at:end].tobytes().decode("utf-8", "replace")
        codes = np.frombuffer(f" {own} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        yield np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def present_features(codes: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
    """Sorted distinct features of a whole text, of those marked in ``wanted`` if given."""
    found = []
    for at in range(0, max(len(codes) - GRAM_SIZES[0] + 1, 0), PIECE_CHARS):
        for size in GRAM_SIZES:
            own = gram_features(codes[at : at + PIECE_CHARS + size - 1], size)
            found.append(own if wanted is None else own[wanted[own]])
        if len(found) > 64:
            found = [np.unique(np.concatenate(found))]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """``features`` (sorted) with their ``weights``, naive Bayes ratio included, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every row.

        The whole text is read. A null or empty text has no features and gets the
        score of the bias alone. Other columns are not read.
        """
        features, weights, bias = self.features, self.weights, self.bias

        def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = np.zeros(BUCKETS, dtype=bool)
            wanted[features] = True
            for batch in batches:
                sums = [
                    weights[np.searchsorted(features, present_features(codes, wanted))].sum()
                    for codes in _texts(batch.column("text"))
                ]
                scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float) + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

        rows = rows.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
        return rows.mapInArrow(score_batches, "doc_id bigint, score double")


def labelled_sample(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Texts with a ``toxic`` label of 0 or 1: all, or ``per_class`` of each class.

    ``labels`` has doc_id and toxic; documents that carry both labels are left out.
    """
    known = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
        .where("toxic = other")
    )
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    both = stored(chosen[0].union(chosen[1]).select("doc_id", "toxic"), "toxicity-sample")
    # At most 2 x per_class rows, so the broadcast is bounded.
    return documents.select("doc_id", "text").join(F.broadcast(both), "doc_id").select("toxic", "text")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that hold a feature, summed over the task."""
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for toxic, codes in zip(batch.column("toxic").to_pylist(), _texts(batch.column("text")), strict=True):
            counts[toxic][present_features(codes)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["feature", "clean", "toxic"]
    )


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) covers.

    Without texts of both classes there is nothing to tell apart: the model then has no
    features and scores every text 0 (only clean or no texts seen) or 1 (only toxic).
    """
    sample = stored(labelled_sample(documents, labels, per_class), "toxicity-texts")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 500.0 if toxic else -500.0)

    rate_clean = (F.col("clean") + 0.5) / (clean + 1.0)
    rate_toxic = (F.col("toxic") + 0.5) / (toxic + 1.0)
    pooled = (F.col("clean") + F.col("toxic") + 1.0) / (clean + toxic + 2.0)
    best = (
        sample.mapInArrow(_count, "feature bigint, clean bigint, toxic bigint")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select(
            "feature",
            F.log(rate_toxic / rate_clean).alias("ratio"),
            (F.abs(rate_toxic - rate_clean) / F.sqrt(pooled * (1 - pooled) + 1e-9)).alias("contrast"),
        )
        .orderBy(F.desc("contrast"), "feature")
        .limit(FEATURES)
        .toPandas()
        .sort_values("feature")
    )
    features, ratios = best["feature"].to_numpy(), best["ratio"].to_numpy()

    def to_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(BUCKETS, dtype=bool)
        wanted[features] = True
        for batch in batches:
            places = [np.searchsorted(features, present_features(c, wanted)) for c in _texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(places, pa.list_(pa.int32()))], ["label", "places"]
            )

    as_vector = F.udf(lambda places: Vectors.sparse(len(features), places, ratios[places]), VectorUDT())
    data = stored(sample.mapInArrow(to_vectors, "label int, places array<int>"), "toxicity-features").select(
        F.col("label").cast("double"), as_vector("places").alias("features")
    )
    fitted = LogisticRegression(regParam=0.01, standardization=False, maxIter=60).fit(data.cache())
    data.unpersist()
    return ToxicityModel(features, fitted.coefficients.toArray() * ratios, float(fitted.intercept))
