"""Toxicity scores by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The presence of a word, of two words in a row or of two words around a third is a feature. Learning
rates are kept per feature, and the L1 term leaves few weights above zero, so the model is a
short list that travels with the scoring function.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from millrace.llm.words import U64, Words, cuts, distinct, mixed, slices, words
from millrace.sources.tables import read_table

#: Labelled rows to learn from at most: more are thinned by a hash of doc_id to about this many.
TRAINING_ROWS = 16_000
BITS = 20
RATE, SMOOTH, L1, L2, PASSES = 1.0, 1.0, 6.0, 1.0, 4
#: Features of fewer labelled texts than this are not learned.
LEAST_TEXTS = 3
TOXIC = 0.7
#: Text whose features are made at once; they take some forty times its size.
_TEXT_BYTES = 1 << 20


class Model(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of all words and word pairs of consecutive texts, with repeats."""
    h, text = found.hashes, np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    parts = [(text, h)]
    for gap in (1, 2):
        same = text[:-gap] == text[gap:]
        parts.append((text[gap:][same], mixed(h[:-gap] * U64(2 * gap + 1) + h[gap:])[same]))
    return np.concatenate([t for t, _ in parts]), (np.concatenate([x for _, x in parts]) >> U64(64 - BITS)).astype(np.int64)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Features of all texts stay here, so they are kept as 32-bit numbers in one copy.
    parts, toxic, texts = [], [], np.zeros(1 << BITS, np.int64)
    for batch in batches:
        for part in slices(batch, limit=_TEXT_BYTES):
            text, feature = _features(words(part.column("text"), letters=True))
            both = distinct(text << BITS | feature)
            ends = np.searchsorted(both >> BITS, np.arange(1, part.num_rows + 1))
            parts.append(((both & ((1 << BITS) - 1)).astype(np.int32), ends))
            texts += np.bincount(parts[-1][0], minlength=1 << BITS)
            toxic += part.column("toxic").to_pylist()
    common = np.flatnonzero(texts >= LEAST_TEXTS)
    number = np.full(1 << BITS, -1, np.int32)
    number[common] = np.arange(len(common))
    rows = []
    while parts:
        feature, ends = parts.pop(0)
        place = number[feature]
        known = np.append(0, np.cumsum(place >= 0))
        rows += np.split(place[place >= 0], known[ends[:-1]])
    # The last weight is the bias: a feature of every text, which the L1 term spares.
    z, n, limit = np.zeros(len(common) + 1), np.zeros(len(common) + 1), np.full(len(common) + 1, L1)
    limit[-1] = 0

    def weights(z: np.ndarray, n: np.ndarray, limit: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - limit, 0) / ((SMOOTH + np.sqrt(n)) / RATE + L2)

    order = np.random.default_rng(11)
    for _ in range(PASSES):
        for i in order.permutation(len(toxic)):
            at = np.append(rows[i], len(common))
            own_z, own_n = z[at], n[at]
            w = weights(own_z, own_n, limit[at])
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - toxic[i]
            z[at] = own_z + g - (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / RATE * w
            n[at] = own_n + g * g
    w = weights(z, n, limit)
    used = np.flatnonzero(w[:-1])
    yield pa.record_batch({"feature": pa.array([*common[used], 1 << BITS], pa.int64()), "weight": np.append(w[used], w[-1])})


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learns from texts (doc_id, text) with a label (doc_id, toxic 0 or 1).

    Rows without text count as empty, rows without label are left out. Without any labelled rows
    every text gets a score of one half.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    share = min(1.0, rows / max(1, labels.count()))
    # At most about `rows` rows of two numbers: small enough to send to every task.
    labels = F.broadcast(labels.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {int(share * 1_000_000)}")))
    texts = docs.select("doc_id", "text").join(labels, "doc_id").orderBy("doc_id").select("text", "toxic")
    found = texts.coalesce(1).mapInArrow(_fit, "feature long, weight double").toPandas().sort_values("feature")
    if found.empty:
        return Model(np.empty(0, np.int64), np.empty(0), 0.0)
    return Model(found.feature.to_numpy()[:-1], found.weight.to_numpy()[:-1], float(found.weight.iloc[-1]))


def toxicity(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without words."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS)
        table[model.features] = model.weights
        out = np.empty(len(texts))
        for a, b in cuts(texts, _TEXT_BYTES):
            at, feature = _features(words(texts.slice(a, b - a), letters=True))
            used = table[feature] != 0
            both = distinct(at[used] << BITS | feature[used])
            total = np.bincount(both >> BITS, table[both & ((1 << BITS) - 1)], minlength=b - a)
            out[a:b] = 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))
        return pa.array(out)

    return score(text)


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the two thirds of documents that may be learned from."""
    return labels.where("crc32(cast(doc_id as string)) % 3 != 1")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score and verdict of every document; a third of the labels is held out."""
    docs = read_table(spark, tables, "documents")
    model = fit_toxicity(docs, training_labels(read_table(spark, tables, "labels")))
    scored = docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        F.expr("crc32(cast(doc_id as string)) % 3 = 1").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )
